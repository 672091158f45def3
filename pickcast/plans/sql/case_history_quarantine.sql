-- Rejected history rows with the first rule each breaks.
SELECT * FROM (
  SELECT h.*,
    CASE WHEN avail_date IS NULL THEN 'null_date'
         WHEN avail_hour IS NULL OR avail_hour NOT BETWEEN 0 AND 23 THEN 'bad_hour'
         WHEN warehouse NOT IN (SELECT warehouse FROM sites) THEN 'unknown_site' END AS reason
  FROM case_history h) WHERE reason IS NOT NULL
