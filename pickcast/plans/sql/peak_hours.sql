-- Three busiest hours per site, day and equipment.
WITH hv AS ({hourly_volume_all_sites}),
r AS (
  SELECT warehouse, work_date, equip, hour, boxes,
    row_number() OVER (PARTITION BY warehouse, work_date, equip ORDER BY boxes DESC, hour ASC) AS rank,
    sum(boxes) OVER (PARTITION BY warehouse, work_date, equip) AS total
  FROM hv)
SELECT warehouse, work_date, equip, CAST(rank AS INTEGER) AS rank, hour, boxes, boxes / total AS share
FROM r WHERE rank <= 3
