WITH points AS (SELECT row_number() OVER () AS id, * FROM sample_points),
reach AS (
  SELECT p.id, e.val, e.cust_id IS NOT NULL AS hit, e.load_time <= p.sample_date AS known,
    e.data_date >= p.sample_date - INTERVAL 30 DAY AS w30, e.data_date >= p.sample_date - INTERVAL 90 DAY AS w90
  FROM points p LEFT JOIN cust_events e
    ON e.cust_id = p.cust_id AND e.data_date <= p.sample_date AND e.data_date >= p.sample_date - INTERVAL 180 DAY
),
found AS (
  SELECT id,
    count(*) FILTER (w30 AND known) AS k30, coalesce(sum(val) FILTER (w30 AND known), 0.0) AS ks30, count(*) FILTER (w30) AS f30, coalesce(sum(val) FILTER (w30), 0.0) AS fs30,
    count(*) FILTER (w90 AND known) AS k90, coalesce(sum(val) FILTER (w90 AND known), 0.0) AS ks90, count(*) FILTER (w90) AS f90, coalesce(sum(val) FILTER (w90), 0.0) AS fs90,
    count(*) FILTER (known) AS k180, coalesce(sum(val) FILTER (known), 0.0) AS ks180, count(*) FILTER (hit) AS f180, coalesce(sum(val), 0.0) AS fs180
  FROM reach GROUP BY id
)
SELECT cust_id, prd_id, sample_date, label,
  k30 AS known_30D_events, ks30 AS known_30D_val_sum, f30 AS final_30D_events, fs30 AS final_30D_val_sum,
  k90 AS known_90D_events, ks90 AS known_90D_val_sum, f90 AS final_90D_events, fs90 AS final_90D_val_sum,
  k180 AS known_180D_events, ks180 AS known_180D_val_sum, f180 AS final_180D_events, fs180 AS final_180D_val_sum,
  k30 <> f30 OR k90 <> f90 OR k180 <> f180 AS changed
FROM points JOIN found USING (id)
