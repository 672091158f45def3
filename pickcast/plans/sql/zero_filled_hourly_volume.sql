-- Every working day of the training table's span x hours 6-16 x its equipment types; quiet cells are 0.
WITH hv AS ({hourly_volume}),
span AS (SELECT min(work_date) AS lo, max(work_date) AS hi FROM hv WHERE equip IS NOT NULL),
eq AS (SELECT DISTINCT equip FROM hv WHERE equip IS NOT NULL),
hrs AS (SELECT CAST(range AS INTEGER) AS hour FROM range(6, 17)),
grid AS (
  SELECT w.*, eq.equip, hrs.hour FROM workdays w, span, eq, hrs
  WHERE w.work_date BETWEEN span.lo AND span.hi)
SELECT g.work_date, g.equip, g.hour, g.workday, g.monthweek, g.weekday, g.monthday, g.month,
  CAST(year(g.work_date) AS INTEGER) AS year, g.befvac, g.aftvac, g.befchrist, g.aftchrist,
  CAST(coalesce(hv.boxes, 0) AS BIGINT) AS boxes,
  CAST(CASE WHEN hv.boxes IS NULL THEN 0 ELSE hv.cube_total END AS BIGINT) AS cube_total
FROM grid g LEFT JOIN hv ON g.work_date = hv.work_date AND g.equip = hv.equip AND g.hour = hv.hour
