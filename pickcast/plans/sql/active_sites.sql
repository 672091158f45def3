-- Active sites with the building to forecast (2 for warehouse 3, else 1).
SELECT warehouse,
  CAST(CASE WHEN warehouse = 3 THEN 2 ELSE 1 END AS INTEGER) AS building,
  building AS stored_building,
  regexp_replace(site_name, '^\s+|\s+$', '', 'g') AS site_name,
  (CASE WHEN warehouse = 3 THEN 2 ELSE 1 END) <> building AS mismatch
FROM sites WHERE is_active = 1
