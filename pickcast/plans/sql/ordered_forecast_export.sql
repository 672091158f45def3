-- Published rows of 2018-12-17 to 2018-12-21 in export order.
SELECT * FROM forecast_case WHERE work_date BETWEEN DATE '2018-12-17' AND DATE '2018-12-21'
ORDER BY work_date, equip, hour, warehouse, building
