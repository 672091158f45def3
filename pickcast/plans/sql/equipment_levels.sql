-- Distinct equipment of the training table numbered in ascending order, with cell counts.
WITH hv AS ({hourly_volume})
SELECT equip, CAST(row_number() OVER (ORDER BY equip COLLATE C) - 1 AS INTEGER) AS level_index,
  count(*) AS n_cells
FROM hv WHERE equip IS NOT NULL GROUP BY equip
