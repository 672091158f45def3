-- History rows with a date, an hour 0-23 and a known site.
SELECT h.* FROM case_history h
WHERE h.avail_date IS NOT NULL AND h.avail_hour BETWEEN 0 AND 23
  AND h.warehouse IN (SELECT warehouse FROM sites)
