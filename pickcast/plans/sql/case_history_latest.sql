-- The latest loaded version of every box; equal-time versions resolve by the
-- remaining columns, larger first and values before NULL.
SELECT case_id, warehouse, building, equip, avail_date, avail_hour, two_day, cube_inch, cutoff_group, loaded_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY case_id
        ORDER BY loaded_at DESC, warehouse DESC, building DESC, equip DESC NULLS LAST,
                 avail_date DESC NULLS LAST, avail_hour DESC NULLS LAST, two_day DESC NULLS LAST,
                 cube_inch DESC NULLS LAST, cutoff_group DESC NULLS LAST) AS rn
      FROM case_history)
WHERE rn = 1
