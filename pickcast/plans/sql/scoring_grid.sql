-- Working days of 2019-01-02 x forecast hours 6-16 x equipment types, with zero targets.
SELECT w.work_date, e.equip, h.hour, w.workday, w.monthweek, w.weekday, w.monthday, w.month,
  CAST(year(w.work_date) AS INTEGER) AS year, w.befvac, w.aftvac, w.befchrist, w.aftchrist,
  CAST(0 AS BIGINT) AS boxes, CAST(0 AS BIGINT) AS cube_total
FROM workdays w CROSS JOIN forecast_hours h CROSS JOIN equipment_types e
WHERE w.work_date BETWEEN DATE '2019-01-02' AND DATE '2019-01-02' AND h.hour BETWEEN 6 AND 16
