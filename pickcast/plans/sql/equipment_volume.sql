-- Hourly PALLETJACK boxes at warehouse 3, building 2, hours 7 to 16.
WITH v AS (
  SELECT avail_date, avail_hour AS hour, count(*) AS boxes
  FROM case_history
  WHERE warehouse = 3 AND building = 2 AND equip = 'PALLETJACK' AND avail_hour BETWEEN 7 AND 16
    AND cutoff_group IS NOT NULL AND cutoff_group NOT IN ('TRUCK', 'COLGATE')
  GROUP BY 1, 2)
SELECT w.work_date, CAST(v.hour AS INTEGER) AS hour, w.workday, w.monthweek, w.weekday, w.monthday,
  w.month, CAST(year(w.work_date) AS INTEGER) AS year, w.befvac, w.aftvac, w.befchrist, w.aftchrist,
  CAST(v.boxes AS BIGINT) AS boxes
FROM v JOIN workdays w ON v.avail_date = w.work_date
