-- Filled-in minutes as they are; the others from the minutes per box of the equipment type.
WITH rates AS (
  SELECT equip, sum(minute_forecast) / sum(boxes) AS rate FROM forecast_case
  WHERE minute_forecast > 0 AND boxes > 0 GROUP BY equip),
needs AS (
  SELECT f.*, CASE WHEN minute_forecast > 0 THEN minute_forecast ELSE 0 END AS filled,
    CASE WHEN minute_forecast > 0 OR boxes <= 0 THEN 0 ELSE rate * boxes END AS estimated
  FROM forecast_case f LEFT JOIN rates r ON f.equip = r.equip)
SELECT warehouse, building, work_date, equip, sum(boxes) AS boxes, sum(filled) / 60 AS filled_hours,
  CASE WHEN count(estimated) = count(*) THEN sum(estimated) / 60 END AS estimated_hours,
  sum(filled) / 60 + CASE WHEN count(estimated) = count(*) THEN sum(estimated) / 60 END AS hours
FROM needs GROUP BY warehouse, building, work_date, equip
