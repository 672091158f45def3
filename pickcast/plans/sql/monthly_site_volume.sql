-- Boxes, cube, active days and peak cell per site, month and equipment.
WITH hv AS ({hourly_volume_all_sites})
SELECT warehouse, year, month, equip, CAST(sum(boxes) AS BIGINT) AS boxes,
  CAST(sum(cube_total) AS BIGINT) AS cube_total, count(DISTINCT work_date) AS working_days,
  CAST(max(boxes) AS BIGINT) AS peak_hour_boxes
FROM hv GROUP BY warehouse, year, month, equip
