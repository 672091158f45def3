-- Daily forecast totals per site, building, date and equipment.
SELECT warehouse, building, work_date, equip, count(*) AS n_hours, sum(boxes) AS boxes,
  sum(cube_total) AS cube_total, CAST(sum(minute_forecast) AS BIGINT) AS minutes
FROM forecast_case GROUP BY 1, 2, 3, 4
