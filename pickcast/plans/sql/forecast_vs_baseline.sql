-- Model and seasonal-baseline error per equipment on shared cells of warehouse 3.
WITH b AS ({seasonal_naive_baseline}),
c AS (
  SELECT f.equip, f.boxes AS forecast, b.boxes AS actual, b.baseline
  FROM forecast_case f JOIN b ON f.work_date = b.work_date AND f.hour = b.hour AND f.equip = b.equip
  WHERE f.warehouse = 3 AND f.building = 2 AND b.baseline IS NOT NULL),
m AS (
  SELECT equip, count(*) AS n, avg(abs(forecast - actual)) AS model_mae, avg(abs(baseline - actual)) AS baseline_mae
  FROM c GROUP BY equip)
SELECT equip, n, model_mae, baseline_mae,
  CASE WHEN baseline_mae <> 0 THEN 1 - model_mae / baseline_mae END AS skill FROM m
