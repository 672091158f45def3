-- Forward pass of the fixed two-unit network over the scoring file, unscaled to boxes.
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
  min(aftchrist)::DOUBLE AS aftchrist_lo, max(aftchrist)::DOUBLE AS aftchrist_hi
FROM volume_future),
b AS (SELECT min(boxes)::DOUBLE AS lo, max(boxes)::DOUBLE AS hi FROM volume_samples),
s AS (SELECT f.*,
  CASE WHEN hour IS NULL THEN NULL WHEN hour_hi = hour_lo THEN 0.5 ELSE (hour - hour_lo) / (hour_hi - hour_lo) END AS x1,
  CASE WHEN workday IS NULL THEN NULL WHEN workday_hi = workday_lo THEN 0.5 ELSE (workday - workday_lo) / (workday_hi - workday_lo) END AS x2,
  CASE WHEN monthweek IS NULL THEN NULL WHEN monthweek_hi = monthweek_lo THEN 0.5 ELSE (monthweek - monthweek_lo) / (monthweek_hi - monthweek_lo) END AS x3,
  CASE WHEN weekday IS NULL THEN NULL WHEN weekday_hi = weekday_lo THEN 0.5 ELSE (weekday - weekday_lo) / (weekday_hi - weekday_lo) END AS x4,
  CASE WHEN monthday IS NULL THEN NULL WHEN monthday_hi = monthday_lo THEN 0.5 ELSE (monthday - monthday_lo) / (monthday_hi - monthday_lo) END AS x5,
  CASE WHEN month IS NULL THEN NULL WHEN month_hi = month_lo THEN 0.5 ELSE (month - month_lo) / (month_hi - month_lo) END AS x6,
  CASE WHEN befvac IS NULL THEN NULL WHEN befvac_hi = befvac_lo THEN 0.5 ELSE (befvac - befvac_lo) / (befvac_hi - befvac_lo) END AS x7,
  CASE WHEN aftvac IS NULL THEN NULL WHEN aftvac_hi = aftvac_lo THEN 0.5 ELSE (aftvac - aftvac_lo) / (aftvac_hi - aftvac_lo) END AS x8,
  CASE WHEN befchrist IS NULL THEN NULL WHEN befchrist_hi = befchrist_lo THEN 0.5 ELSE (befchrist - befchrist_lo) / (befchrist_hi - befchrist_lo) END AS x9,
  CASE WHEN aftchrist IS NULL THEN NULL WHEN aftchrist_hi = aftchrist_lo THEN 0.5 ELSE (aftchrist - aftchrist_lo) / (aftchrist_hi - aftchrist_lo) END AS x10
FROM volume_future f CROSS JOIN r),
n AS (SELECT *, 1 / (1 + exp(-(0.1 + 0.05 * x1 + -0.10 * x2 + 0.15 * x3 + -0.20 * x4 + 0.25 * x5 + -0.30 * x6 + 0.35 * x7 + -0.40 * x8 + 0.45 * x9 + -0.50 * x10))) AS h1,
  1 / (1 + exp(-(0.2 + -0.05 * x1 + 0.10 * x2 + -0.15 * x3 + 0.20 * x4 + -0.25 * x5 + 0.30 * x6 + -0.35 * x7 + 0.40 * x8 + -0.45 * x9 + 0.50 * x10))) AS h2 FROM s)
SELECT hour, workday, monthweek, weekday, monthday, month, befvac, aftvac, befchrist, aftchrist,
  (1 / (1 + exp(-(-0.2 + 0.7 * h1 - 0.4 * h2)))) * (b.hi - b.lo) + b.lo AS prediction
FROM n CROSS JOIN b
