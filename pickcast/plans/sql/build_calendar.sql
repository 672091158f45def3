-- The business calendar of 2016-2019 derived from the holiday list.
WITH d AS (
  SELECT CAST(range AS DATE) AS day FROM range(DATE '2016-01-01', DATE '2020-01-01', INTERVAL 1 DAY)),
w AS (
  SELECT day FROM d
  WHERE isodow(day) BETWEEN 1 AND 5 AND day NOT IN (SELECT holiday_date FROM holidays)),
n AS (
  SELECT day, lag(day) OVER (ORDER BY day) AS prev_day, lead(day) OVER (ORDER BY day) AS next_day FROM w),
f AS (
  SELECT n.day,
    max(CASE WHEN h.holiday_date > n.day AND h.holiday_date < n.next_day THEN 1 ELSE 0 END) AS befvac,
    max(CASE WHEN h.holiday_date < n.day AND h.holiday_date > n.prev_day THEN 1 ELSE 0 END) AS aftvac,
    max(CASE WHEN h.holiday_date > n.day AND h.holiday_date < n.next_day THEN h.is_christmas ELSE 0 END) AS befchrist,
    max(CASE WHEN h.holiday_date < n.day AND h.holiday_date > n.prev_day THEN h.is_christmas ELSE 0 END) AS aftchrist
  FROM n LEFT JOIN holidays h ON h.holiday_date > n.prev_day - 40 AND h.holiday_date < n.next_day + 40
  GROUP BY n.day)
SELECT day AS work_date,
  CAST(row_number() OVER (PARTITION BY year(day), month(day) ORDER BY day) AS INTEGER) AS workday,
  CAST(ceil(day(day) / 7.0) AS INTEGER) AS monthweek,
  CAST(isodow(day) + 1 AS INTEGER) AS weekday,
  CAST(day(day) AS INTEGER) AS monthday,
  CAST(month(day) AS INTEGER) AS month,
  CAST(coalesce(befvac, 0) AS INTEGER) AS befvac, CAST(coalesce(aftvac, 0) AS INTEGER) AS aftvac,
  CAST(coalesce(befchrist, 0) AS INTEGER) AS befchrist, CAST(coalesce(aftchrist, 0) AS INTEGER) AS aftchrist
FROM f
