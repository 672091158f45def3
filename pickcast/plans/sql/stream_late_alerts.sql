-- Arrivals and late arrivals per site and UTC load hour.
SELECT warehouse,
  make_timestamptz(CAST(floor(epoch_us(loaded_at) / 3600000000) * 3600000000 AS BIGINT)) AS window_start,
  count(*) AS rows,
  count(*) FILTER (WHERE avail_date IS NOT NULL
    AND epoch_us(loaded_at) > (avail_date - DATE '1970-01-01') * 86400000000 + 21600000000) AS late_rows
FROM case_history GROUP BY 1, 2
