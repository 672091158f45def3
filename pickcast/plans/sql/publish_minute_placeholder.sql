-- As the upsert, but existing keys keep their published labour minutes and new keys get 0.
WITH u AS (
  SELECT warehouse, building, work_date, hour, equip, boxes, cube_total
  FROM (SELECT *, row_number() OVER (PARTITION BY warehouse, building, work_date, hour, equip
                                     ORDER BY produced_at DESC) AS rn FROM forecast_updates)
  WHERE rn = 1)
SELECT f.* FROM forecast_case f
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.warehouse = f.warehouse AND u.building = f.building
  AND u.work_date = f.work_date AND u.hour = f.hour AND u.equip = f.equip)
UNION ALL
SELECT u.*, CAST(coalesce(f.minute_forecast, 0) AS INTEGER) AS minute_forecast
FROM u LEFT JOIN forecast_case f ON u.warehouse = f.warehouse AND u.building = f.building
  AND u.work_date = f.work_date AND u.hour = f.hour AND u.equip = f.equip
