-- Least and greatest cell over all columns and rows of the training file.
SELECT CAST(min(least(hour, workday, monthweek, weekday, monthday, month, befvac, aftvac, befchrist, aftchrist, boxes)) AS DOUBLE) AS min_value,
  CAST(max(greatest(hour, workday, monthweek, weekday, monthday, month, befvac, aftvac, befchrist, aftchrist, boxes)) AS DOUBLE) AS max_value
FROM volume_samples
