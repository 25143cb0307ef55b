-- Meter days with readings but no stored summary row.
WITH r AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mpxn, period_from ORDER BY landed_at DESC, raw_value DESC, account_id DESC NULLS LAST, energy DESC NULLS LAST, period_to DESC NULLS LAST, unit DESC NULLS LAST) AS rn
    FROM consumption
    WHERE energy IN ('E', 'G') AND raw_value IS NOT NULL AND raw_value >= 0
  ) WHERE rn = 1
), d AS (
  SELECT mpxn, CAST(timezone('Europe/London', period_from) AS DATE) AS date, max(account_id) AS account_id,
         count(*) AS slots, min(landed_at) AS first_landed
  FROM r GROUP BY ALL
)
SELECT d.* FROM d ANTI JOIN daily_consumption_summary s ON s.mpxn = d.mpxn AND s.date = d.date
