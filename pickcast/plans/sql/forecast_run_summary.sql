-- Per incoming run: rows, keys, dates, latest production time, keys added and keys changed.
WITH j AS (
  SELECT u.*, f.warehouse IS NOT NULL AS present,
    f.warehouse IS NOT NULL AND NOT (u.boxes IS NOT DISTINCT FROM f.boxes
      AND u.cube_total IS NOT DISTINCT FROM f.cube_total
      AND u.minute_forecast IS NOT DISTINCT FROM f.minute_forecast) AS differs
  FROM forecast_updates u LEFT JOIN forecast_case f ON u.warehouse = f.warehouse
    AND u.building = f.building AND u.work_date = f.work_date AND u.hour = f.hour AND u.equip = f.equip),
k AS (
  SELECT run_id, warehouse, building, work_date, hour, equip, count(*) AS n, bool_or(present) AS present,
    bool_or(differs) AS changed, max(produced_at) AS p
  FROM j GROUP BY 1, 2, 3, 4, 5, 6)
SELECT run_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS keys, min(work_date) AS first_date,
  max(work_date) AS last_date, max(p) AS produced_at,
  count(*) FILTER (WHERE NOT present) AS new_keys, count(*) FILTER (WHERE changed) AS changed_keys
FROM k GROUP BY run_id
