-- Boxes occurring in two or more rows, with row count, distinct versions and load span.
WITH v AS (
  SELECT case_id, warehouse, building, equip, avail_date, avail_hour, two_day, cube_inch,
    cutoff_group, loaded_at, count(*) AS n
  FROM case_history GROUP BY ALL)
SELECT case_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions,
  min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM v GROUP BY case_id HAVING sum(n) >= 2
