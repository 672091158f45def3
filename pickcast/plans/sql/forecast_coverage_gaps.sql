-- Expected forecast cells of active sites, 2018-11-15 to 2018-12-31, missing from the table.
WITH e AS (
  SELECT s.warehouse, s.building, w.work_date, CAST(h.range AS INTEGER) AS hour, q.equip
  FROM sites s, workdays w, range(6, 17) h, (SELECT DISTINCT equip FROM forecast_case) q
  WHERE s.is_active = 1 AND w.work_date BETWEEN DATE '2018-11-15' AND DATE '2018-12-31')
SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM forecast_case f WHERE f.warehouse = e.warehouse
  AND f.building = e.building AND f.work_date = e.work_date AND f.hour = e.hour AND f.equip = e.equip)
