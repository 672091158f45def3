-- History rows whose date is not a working day, per site and date.
SELECT warehouse, avail_date, count(*) AS n_rows, CAST(sum(cube_inch) AS BIGINT) AS cube_total
FROM case_history
WHERE avail_date IS NOT NULL AND avail_date NOT IN (SELECT work_date FROM workdays)
GROUP BY 1, 2
