-- The scoring grid of 2019-01-02 for every active site.
SELECT s.warehouse, s.building, w.work_date, e.equip, h.hour, w.workday, w.monthweek, w.weekday,
  w.monthday, w.month, CAST(year(w.work_date) AS INTEGER) AS year, w.befvac, w.aftvac,
  w.befchrist, w.aftchrist, CAST(0 AS BIGINT) AS boxes, CAST(0 AS BIGINT) AS cube_total
FROM sites s CROSS JOIN workdays w CROSS JOIN forecast_hours h CROSS JOIN equipment_types e
WHERE s.is_active = 1 AND w.work_date = DATE '2019-01-02' AND h.hour BETWEEN 6 AND 16
