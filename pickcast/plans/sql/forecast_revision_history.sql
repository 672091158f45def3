-- Published rows first, then one version per production time; each ends where the next begins.
WITH v AS (
  SELECT *, NULL::BIGINT AS run_id, NULL::TIMESTAMPTZ AS valid_from FROM forecast_case
  UNION ALL
  SELECT DISTINCT warehouse, building, work_date, hour, equip, boxes, cube_total, minute_forecast, run_id, produced_at
  FROM forecast_updates)
SELECT warehouse, building, work_date, hour, equip, boxes, cube_total, minute_forecast,
  CAST(row_number() OVER cell AS INTEGER) AS version, run_id, valid_from, lead(valid_from) OVER cell AS valid_to
FROM v WINDOW cell AS (PARTITION BY warehouse, building, work_date, hour, equip ORDER BY valid_from NULLS FIRST)
