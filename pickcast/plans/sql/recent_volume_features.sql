-- For each training row, boxes of the 1, 5 and 20 working days before it that were loaded by 06:00 UTC on its date.
WITH v AS ({hourly_volume_all_sites}),
days AS (SELECT work_date, row_number() OVER (ORDER BY work_date) AS day FROM workdays),
counted AS (
  SELECT h.warehouse, h.equip, CASE WHEN avail_hour < 6 THEN 6 ELSE avail_hour END AS hour, d.day, loaded_at
  FROM case_history h JOIN sites s ON h.warehouse = s.warehouse AND h.building = s.building AND s.is_active = 1
  JOIN days d ON h.avail_date = d.work_date
  WHERE avail_hour BETWEEN 1 AND 16 AND cutoff_group NOT IN ('TRUCK', 'COLGATE'))
SELECT v.*,
  (SELECT count(*) FROM counted c WHERE c.warehouse = v.warehouse AND c.equip IS NOT DISTINCT FROM v.equip AND c.hour = v.hour
     AND c.day BETWEEN d.day - 1 AND d.day - 1 AND loaded_at < CAST(v.work_date AS TIMESTAMP) + INTERVAL 6 HOUR) AS boxes_1d,
  (SELECT count(*) FROM counted c WHERE c.warehouse = v.warehouse AND c.equip IS NOT DISTINCT FROM v.equip AND c.hour = v.hour
     AND c.day BETWEEN d.day - 5 AND d.day - 1 AND loaded_at < CAST(v.work_date AS TIMESTAMP) + INTERVAL 6 HOUR) AS boxes_5d,
  (SELECT count(*) FROM counted c WHERE c.warehouse = v.warehouse AND c.equip IS NOT DISTINCT FROM v.equip AND c.hour = v.hour
     AND c.day BETWEEN d.day - 20 AND d.day - 1 AND loaded_at < CAST(v.work_date AS TIMESTAMP) + INTERVAL 6 HOUR) AS boxes_20d
FROM v JOIN days d ON v.work_date = d.work_date
