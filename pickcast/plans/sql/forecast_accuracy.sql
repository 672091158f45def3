-- Published forecasts against actual box counts per site and equipment.
WITH a AS (
  SELECT warehouse, building, avail_date, equip, CASE WHEN avail_hour < 6 THEN 6 ELSE avail_hour END AS hour,
    count(*) AS actual
  FROM case_history
  WHERE avail_hour BETWEEN 1 AND 16 AND cutoff_group IS NOT NULL AND cutoff_group NOT IN ('TRUCK', 'COLGATE')
  GROUP BY 1, 2, 3, 4, 5),
s AS (
  SELECT f.*, coalesce(a.actual, 0) AS actual FROM forecast_case f LEFT JOIN a
  ON f.warehouse = a.warehouse AND f.building = a.building AND f.work_date = a.avail_date
    AND f.equip = a.equip AND f.hour = a.hour)
SELECT warehouse, equip, count(*) AS n, sum(boxes) AS total_forecast, CAST(sum(actual) AS BIGINT) AS total_actual,
  avg(abs(boxes - actual)) AS mae, sqrt(avg((boxes - actual) * (boxes - actual))) AS rmse,
  avg(boxes - actual) AS bias
FROM s GROUP BY 1, 2
