-- Data-quality counts per site and UTC load date.
SELECT h.warehouse,
  DATE '1970-01-01' + CAST(floor(epoch_us(h.loaded_at) / 86400000000) AS INTEGER) AS load_date,
  count(*) AS n_rows,
  count(*) FILTER (WHERE h.avail_date IS NULL) AS null_date,
  count(*) FILTER (WHERE h.avail_date IS NOT NULL AND w.work_date IS NULL) AS off_calendar,
  count(*) FILTER (WHERE h.avail_hour IS NULL) AS null_hour,
  count(*) FILTER (WHERE h.avail_hour IS NOT NULL AND h.avail_hour NOT BETWEEN 1 AND 16) AS outside_hours,
  count(*) FILTER (WHERE h.equip IS NULL) AS null_equip,
  count(*) FILTER (WHERE h.cube_inch IS NULL) AS null_cube,
  count(*) FILTER (WHERE h.cube_inch <= 0) AS nonpositive_cube,
  count(*) FILTER (WHERE h.cutoff_group IS NULL) AS null_group,
  count(*) FILTER (WHERE h.cutoff_group IS NOT NULL
    AND h.cutoff_group NOT IN ('PARCEL', 'TRUCK', 'COLGATE', 'LTL', 'WILL CALL')) AS odd_group
FROM case_history h LEFT JOIN workdays w ON h.avail_date = w.work_date
GROUP BY 1, 2
