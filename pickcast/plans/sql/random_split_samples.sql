-- Exact-size draw of round_half_even(0.75 n) training rows by md5 of seed, row values and copy number.
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY hour, workday, monthweek, weekday, monthday, month, befvac, aftvac, befchrist, aftchrist, boxes) AS copy FROM volume_samples),
d AS (
  SELECT *, md5(concat_ws('|', '500', coalesce(CAST(hour AS VARCHAR), '\N'), coalesce(CAST(workday AS VARCHAR), '\N'), coalesce(CAST(monthweek AS VARCHAR), '\N'), coalesce(CAST(weekday AS VARCHAR), '\N'), coalesce(CAST(monthday AS VARCHAR), '\N'), coalesce(CAST(month AS VARCHAR), '\N'), coalesce(CAST(befvac AS VARCHAR), '\N'), coalesce(CAST(aftvac AS VARCHAR), '\N'), coalesce(CAST(befchrist AS VARCHAR), '\N'), coalesce(CAST(aftchrist AS VARCHAR), '\N'), coalesce(CAST(boxes AS VARCHAR), '\N'), CAST(copy AS VARCHAR))) AS draw FROM c)
SELECT hour, workday, monthweek, weekday, monthday, month, befvac, aftvac, befchrist, aftchrist, boxes,
  row_number() OVER (ORDER BY draw, hour, workday, monthweek, weekday, monthday, month, befvac, aftvac, befchrist, aftchrist, boxes, copy) <= round_even(0.75 * count(*) OVER (), 0) AS is_train
FROM d
