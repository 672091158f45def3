-- Boxes per site and day, and those loaded after 06:00 UTC on the day.
SELECT warehouse, avail_date, count(*) AS boxes,
  count(*) FILTER (WHERE epoch_us(loaded_at) > (avail_date - DATE '1970-01-01') * 86400000000 + 21600000000) AS late_boxes,
  count(*) FILTER (WHERE epoch_us(loaded_at) > (avail_date - DATE '1970-01-01') * 86400000000 + 21600000000) / count(*) AS late_share
FROM case_history WHERE avail_date IS NOT NULL GROUP BY 1, 2
