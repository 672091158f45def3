-- Mean boxes of the same weekday, hour and equipment over the four previous grid dates.
WITH z AS ({zero_filled_hourly_volume}),
b AS (
  SELECT work_date, equip, hour, boxes,
    avg(boxes) OVER w AS m, count(*) OVER w AS n
  FROM z
  WINDOW w AS (PARTITION BY equip, hour, weekday ORDER BY work_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING))
SELECT work_date, equip, hour, boxes,
  CASE WHEN n = 4 THEN m END AS baseline,
  CASE WHEN n = 4 THEN abs(boxes - m) END AS abs_error
FROM b
