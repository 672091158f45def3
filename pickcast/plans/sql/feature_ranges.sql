-- Least and greatest value of every predictor and label of the training table.
WITH hv AS ({hourly_volume})
UNPIVOT (
  SELECT min(hour)::DOUBLE AS hour_lo, max(hour)::DOUBLE AS hour_hi,
    min(workday)::DOUBLE AS workday_lo, max(workday)::DOUBLE AS workday_hi,
    min(monthweek)::DOUBLE AS monthweek_lo, max(monthweek)::DOUBLE AS monthweek_hi,
    min(weekday)::DOUBLE AS weekday_lo, max(weekday)::DOUBLE AS weekday_hi,
    min(monthday)::DOUBLE AS monthday_lo, max(monthday)::DOUBLE AS monthday_hi,
    min(month)::DOUBLE AS month_lo, max(month)::DOUBLE AS month_hi,
    min(year)::DOUBLE AS year_lo, max(year)::DOUBLE AS year_hi,
    min(befvac)::DOUBLE AS befvac_lo, max(befvac)::DOUBLE AS befvac_hi,
    min(aftvac)::DOUBLE AS aftvac_lo, max(aftvac)::DOUBLE AS aftvac_hi,
    min(befchrist)::DOUBLE AS befchrist_lo, max(befchrist)::DOUBLE AS befchrist_hi,
    min(aftchrist)::DOUBLE AS aftchrist_lo, max(aftchrist)::DOUBLE AS aftchrist_hi,
    min(boxes)::DOUBLE AS boxes_lo, max(boxes)::DOUBLE AS boxes_hi,
    min(cube_total)::DOUBLE AS cube_total_lo, max(cube_total)::DOUBLE AS cube_total_hi
  FROM hv)
ON (hour_lo, hour_hi) AS hour, (workday_lo, workday_hi) AS workday,
   (monthweek_lo, monthweek_hi) AS monthweek, (weekday_lo, weekday_hi) AS weekday,
   (monthday_lo, monthday_hi) AS monthday, (month_lo, month_hi) AS month, (year_lo, year_hi) AS year,
   (befvac_lo, befvac_hi) AS befvac, (aftvac_lo, aftvac_hi) AS aftvac,
   (befchrist_lo, befchrist_hi) AS befchrist, (aftchrist_lo, aftchrist_hi) AS aftchrist,
   (boxes_lo, boxes_hi) AS boxes, (cube_total_lo, cube_total_hi) AS cube_total
INTO NAME column_name VALUE min_value, max_value
