-- ISO-week electricity use against the same week a year earlier, with a 4-week mean.
WITH wk AS (
  SELECT mpxn, yearweek(date) AS yw, count(*) AS n, sum(total_kwh) AS kwh, min(date) AS first_day
  FROM daily_consumption_summary WHERE energy = 'E' GROUP BY ALL
), full_weeks AS (SELECT * FROM wk WHERE n = 7), t AS (
  SELECT f.*, p.kwh AS prev, p2.kwh AS prev2
  FROM full_weeks f
  LEFT JOIN full_weeks p ON p.mpxn = f.mpxn AND p.yw = f.yw - 100
  LEFT JOIN full_weeks p2 ON p2.mpxn = f.mpxn AND p2.yw = f.yw - 101
  WHERE f.yw >= yearweek(DATE '2026-12-29' - INTERVAL 364 DAY)
), c AS (
  SELECT *, CASE WHEN prev IS NOT NULL THEN prev WHEN yw % 100 = 53 THEN prev2 END AS comp FROM t
), y AS (
  SELECT *, CASE WHEN comp IS NOT NULL AND comp <> 0 THEN CAST((kwh - comp) / comp * 100 AS DOUBLE) END AS yoy FROM c
)
SELECT mpxn, CAST(date_trunc('week', first_day) AS DATE) AS week_start, CAST(yw AS INTEGER) AS yearweek,
       round(yoy, 2) AS yoy_pct,
       round(avg(yoy) OVER (PARTITION BY mpxn ORDER BY yw ROWS BETWEEN 3 PRECEDING AND CURRENT ROW), 2) AS yoy_pct_4wk
FROM y
