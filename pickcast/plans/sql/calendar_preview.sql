-- First six working days on or after 2018-01-01.
SELECT * FROM workdays WHERE work_date >= DATE '2018-01-01' ORDER BY work_date LIMIT 6
