-- Boxes and cube per working day, equipment and clamped hour for warehouse 3, building 2.
WITH v AS (
  SELECT avail_date, equip, CASE WHEN avail_hour < 6 THEN 6 ELSE avail_hour END AS hour,
         count(*) AS boxes, sum(cube_inch) AS cube_total
  FROM case_history
  WHERE warehouse = 3 AND building = 2 AND avail_hour BETWEEN 1 AND 16
    AND cutoff_group IS NOT NULL AND cutoff_group NOT IN ('TRUCK', 'COLGATE')
  GROUP BY 1, 2, 3)
SELECT w.work_date, v.equip, CAST(v.hour AS INTEGER) AS hour, w.workday, w.monthweek, w.weekday,
  w.monthday, w.month, CAST(year(w.work_date) AS INTEGER) AS year, w.befvac, w.aftvac,
  w.befchrist, w.aftchrist, CAST(v.boxes AS BIGINT) AS boxes, CAST(v.cube_total AS BIGINT) AS cube_total
FROM v JOIN workdays w ON v.avail_date = w.work_date
