-- Volumes that can't be right, with the median of their equipment type's positive volumes.
WITH typical AS (SELECT equip, median(cube_inch) AS typical FROM case_history WHERE cube_inch > 0 GROUP BY equip)
SELECT case_id, warehouse, h.equip, avail_date, loaded_at, cube_inch,
  CASE WHEN cube_inch IS NULL THEN 'missing' WHEN cube_inch <= 0 THEN 'not positive' ELSE 'too large' END AS reason,
  typical AS repaired_cube
FROM case_history h LEFT JOIN typical t ON h.equip IS NOT DISTINCT FROM t.equip
WHERE cube_inch IS NULL OR cube_inch <= 0 OR cube_inch > 1000 * typical
