-- Every column of the training file scaled to [0, 1] by its range over all rows.
WITH r AS (SELECT
  min(hour)::DOUBLE AS hour_lo, max(hour)::DOUBLE AS hour_hi,
  min(workday)::DOUBLE AS workday_lo, max(workday)::DOUBLE AS workday_hi,
  min(monthweek)::DOUBLE AS monthweek_lo, max(monthweek)::DOUBLE AS monthweek_hi,
  min(weekday)::DOUBLE AS weekday_lo, max(weekday)::DOUBLE AS weekday_hi,
  min(monthday)::DOUBLE AS monthday_lo, max(monthday)::DOUBLE AS monthday_hi,
  min(month)::DOUBLE AS month_lo, max(month)::DOUBLE AS month_hi,
  min(befvac)::DOUBLE AS befvac_lo, max(befvac)::DOUBLE AS befvac_hi,
  min(aftvac)::DOUBLE AS aftvac_lo, max(aftvac)::DOUBLE AS aftvac_hi,
  min(befchrist)::DOUBLE AS befchrist_lo, max(befchrist)::DOUBLE AS befchrist_hi,
  min(aftchrist)::DOUBLE AS aftchrist_lo, max(aftchrist)::DOUBLE AS aftchrist_hi,
  min(boxes)::DOUBLE AS boxes_lo, max(boxes)::DOUBLE AS boxes_hi
FROM volume_samples)
SELECT
  CASE WHEN hour IS NULL THEN NULL WHEN hour_hi = hour_lo THEN 0.5 ELSE (hour - hour_lo) / (hour_hi - hour_lo) END AS hour,
  CASE WHEN workday IS NULL THEN NULL WHEN workday_hi = workday_lo THEN 0.5 ELSE (workday - workday_lo) / (workday_hi - workday_lo) END AS workday,
  CASE WHEN monthweek IS NULL THEN NULL WHEN monthweek_hi = monthweek_lo THEN 0.5 ELSE (monthweek - monthweek_lo) / (monthweek_hi - monthweek_lo) END AS monthweek,
  CASE WHEN weekday IS NULL THEN NULL WHEN weekday_hi = weekday_lo THEN 0.5 ELSE (weekday - weekday_lo) / (weekday_hi - weekday_lo) END AS weekday,
  CASE WHEN monthday IS NULL THEN NULL WHEN monthday_hi = monthday_lo THEN 0.5 ELSE (monthday - monthday_lo) / (monthday_hi - monthday_lo) END AS monthday,
  CASE WHEN month IS NULL THEN NULL WHEN month_hi = month_lo THEN 0.5 ELSE (month - month_lo) / (month_hi - month_lo) END AS month,
  CASE WHEN befvac IS NULL THEN NULL WHEN befvac_hi = befvac_lo THEN 0.5 ELSE (befvac - befvac_lo) / (befvac_hi - befvac_lo) END AS befvac,
  CASE WHEN aftvac IS NULL THEN NULL WHEN aftvac_hi = aftvac_lo THEN 0.5 ELSE (aftvac - aftvac_lo) / (aftvac_hi - aftvac_lo) END AS aftvac,
  CASE WHEN befchrist IS NULL THEN NULL WHEN befchrist_hi = befchrist_lo THEN 0.5 ELSE (befchrist - befchrist_lo) / (befchrist_hi - befchrist_lo) END AS befchrist,
  CASE WHEN aftchrist IS NULL THEN NULL WHEN aftchrist_hi = aftchrist_lo THEN 0.5 ELSE (aftchrist - aftchrist_lo) / (aftchrist_hi - aftchrist_lo) END AS aftchrist,
  CASE WHEN boxes IS NULL THEN NULL WHEN boxes_hi = boxes_lo THEN 0.5 ELSE (boxes - boxes_lo) / (boxes_hi - boxes_lo) END AS boxes
FROM volume_samples CROSS JOIN r
