-- Distance between each week's equipment mix and that of the weeks before it.
WITH volume AS (
-- The training table of every active site with its listed building.
WITH v AS (
  SELECT h.warehouse, h.building, avail_date, equip,
         CASE WHEN avail_hour < 6 THEN 6 ELSE avail_hour END AS hour,
         count(*) AS boxes, sum(cube_inch) AS cube_total
  FROM case_history h JOIN sites s ON h.warehouse = s.warehouse AND h.building = s.building
  WHERE s.is_active = 1 AND avail_hour BETWEEN 1 AND 16
    AND cutoff_group IS NOT NULL AND cutoff_group NOT IN ('TRUCK', 'COLGATE')
  GROUP BY 1, 2, 3, 4, 5)
SELECT v.warehouse, v.building, w.work_date, v.equip, CAST(v.hour AS INTEGER) AS hour, w.workday,
  w.monthweek, w.weekday, w.monthday, w.month, CAST(year(w.work_date) AS INTEGER) AS year,
  w.befvac, w.aftvac, w.befchrist, w.aftchrist, CAST(v.boxes AS BIGINT) AS boxes,
  CAST(v.cube_total AS BIGINT) AS cube_total
FROM v JOIN workdays w ON v.avail_date = w.work_date
),
counts AS (
  SELECT warehouse, CAST(date_trunc('week', work_date) AS DATE) AS week_start, equip, sum(boxes) AS boxes
  FROM volume WHERE equip IS NOT NULL GROUP BY ALL
),
weeks AS (SELECT warehouse, week_start, sum(boxes) AS boxes FROM counts GROUP BY ALL),
cells AS (
  SELECT w.warehouse, w.week_start, w.boxes, t.equip,
    coalesce((SELECT sum(c.boxes) FROM counts c WHERE c.warehouse = w.warehouse AND c.equip = t.equip AND c.week_start = w.week_start), 0) AS own,
    coalesce((SELECT sum(c.boxes) FROM counts c WHERE c.warehouse = w.warehouse AND c.equip = t.equip AND c.week_start < w.week_start), 0) AS seen
  FROM weeks w JOIN (SELECT DISTINCT warehouse, equip FROM counts) t ON t.warehouse = w.warehouse
),
totals AS (SELECT *, sum(seen) OVER (PARTITION BY warehouse, week_start) AS before FROM cells)
SELECT warehouse, week_start, CAST(boxes AS BIGINT) AS boxes, CAST(before AS BIGINT) AS window_boxes,
  CASE WHEN before > 0 THEN CAST(sum(abs(own * before - seen * boxes)) AS DOUBLE) / CAST(2 * boxes * before AS DOUBLE) END AS drift
FROM totals GROUP BY warehouse, week_start, boxes, before
