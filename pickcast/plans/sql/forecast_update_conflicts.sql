-- Keys arriving more than once, with run count, disagreement and latest production time.
SELECT warehouse, building, work_date, hour, equip, count(*) AS n_rows, count(DISTINCT run_id) AS n_runs,
  count(DISTINCT (boxes, cube_total, minute_forecast)) > 1 AS conflicting,
  max(produced_at) AS latest_produced
FROM forecast_updates
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2
