-- Incoming rows bound to the published table's eight columns.
SELECT warehouse, building, work_date, hour, equip, boxes, cube_total, minute_forecast FROM forecast_updates
