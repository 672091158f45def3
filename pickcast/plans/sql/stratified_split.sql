-- 75/25 split of the training table within boxes quartile strata, seed 111, drawn by md5.
WITH hv AS ({hourly_volume}),
q AS (
  SELECT min(boxes) AS q0,
    quantile_cont(boxes, 0.25) AS q1, quantile_cont(boxes, 0.5) AS q2, quantile_cont(boxes, 0.75) AS q3
  FROM hv),
b AS (
  SELECT hv.work_date, hv.equip, hv.hour, hv.boxes,
    CAST((q1 > q0 AND boxes > q1) AS INTEGER) + CAST((q2 > q1 AND boxes > q2) AS INTEGER)
      + CAST((q3 > q2 AND boxes > q3) AS INTEGER) AS stratum,
    md5(concat_ws('|', '111', coalesce(CAST(work_date AS VARCHAR), '\N'),
      coalesce(equip, '\N'), coalesce(CAST(hour AS VARCHAR), '\N'))) AS draw
  FROM hv CROSS JOIN q)
SELECT work_date, equip, hour, boxes, CAST(stratum AS INTEGER) AS stratum,
  row_number() OVER (PARTITION BY stratum ORDER BY draw, work_date, equip, hour)
    <= ceil(0.75 * count(*) OVER (PARTITION BY stratum)) AS is_train
FROM b
