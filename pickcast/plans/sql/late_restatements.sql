-- Training-table cells whose counts changed after the forecast morning of their day.
WITH r AS (
  SELECT avail_date, equip, CASE WHEN avail_hour < 6 THEN 6 ELSE avail_hour END AS hour, cube_inch,
    epoch_us(loaded_at) < (avail_date - DATE '1970-01-01') * 86400000000 + 21600000000 AS morning
  FROM case_history
  WHERE warehouse = 3 AND building = 2 AND avail_hour BETWEEN 1 AND 16
    AND cutoff_group IS NOT NULL AND cutoff_group NOT IN ('TRUCK', 'COLGATE')),
c AS (
  SELECT avail_date, equip, hour,
    count(*) FILTER (WHERE morning) AS morning_boxes, count(*) AS final_boxes,
    CAST(sum(cube_inch) FILTER (WHERE morning) AS BIGINT) AS morning_cube,
    CAST(sum(cube_inch) AS BIGINT) AS final_cube
  FROM r GROUP BY 1, 2, 3)
SELECT c.avail_date AS work_date, equip, CAST(hour AS INTEGER) AS hour, morning_boxes, final_boxes,
  final_boxes - morning_boxes AS late_boxes, morning_cube, final_cube
FROM c JOIN workdays w ON c.avail_date = w.work_date
WHERE morning_boxes <> final_boxes OR morning_cube IS DISTINCT FROM final_cube
