-- Each equipment type's share of every hour's boxes at warehouse 3.
WITH hv AS ({hourly_volume}),
p AS (SELECT hour, equip, sum(boxes) AS boxes FROM hv WHERE equip IS NOT NULL GROUP BY hour, equip)
SELECT hour, equip, CAST(boxes AS BIGINT) AS boxes, boxes / sum(boxes) OVER (PARTITION BY hour) AS share
FROM p
