-- Seven-row rolling mean of complete-day electricity kWh per meter over the last 45 days.
WITH r AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mpxn, period_from ORDER BY landed_at DESC, raw_value DESC, account_id DESC NULLS LAST, energy DESC NULLS LAST, period_to DESC NULLS LAST, unit DESC NULLS LAST) AS rn
    FROM consumption
    WHERE energy = 'E' AND raw_value IS NOT NULL AND raw_value >= 0
      AND period_from >= TIMESTAMPTZ '2026-12-29 12:00:00+00' - INTERVAL 45 DAY
  ) WHERE rn = 1
), d AS (
  SELECT mpxn, CAST(timezone('Europe/London', period_from) AS DATE) AS date, max(account_id) AS account_id,
         count(*) AS n, sum(raw_value) AS kwh
  FROM r GROUP BY ALL
), k AS (
  SELECT * FROM d WHERE n = date_diff('minute', timezone('Europe/London', date::TIMESTAMP),
                                      timezone('Europe/London', (date + 1)::TIMESTAMP)) // 30
)
SELECT mpxn, date, account_id,
       CAST(round(avg(kwh) OVER (PARTITION BY mpxn ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 3)
            AS DECIMAL(18,3)) AS rolling_kwh
FROM k
