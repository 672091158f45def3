-- The training file with every value as a double.
SELECT hour::DOUBLE AS hour, workday::DOUBLE AS workday, monthweek::DOUBLE AS monthweek,
  weekday::DOUBLE AS weekday, monthday::DOUBLE AS monthday, month::DOUBLE AS month,
  befvac::DOUBLE AS befvac, aftvac::DOUBLE AS aftvac, befchrist::DOUBLE AS befchrist,
  aftchrist::DOUBLE AS aftchrist, boxes::DOUBLE AS boxes
FROM volume_samples
