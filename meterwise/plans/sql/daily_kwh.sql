-- Daily kWh per meter and Europe/London day, with reading count and expected half-hours.
WITH r AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mpxn, period_from ORDER BY landed_at DESC, raw_value DESC, account_id DESC NULLS LAST, energy DESC NULLS LAST, period_to DESC NULLS LAST, unit DESC NULLS LAST) AS rn
    FROM consumption
    WHERE energy IN ('E', 'G') AND raw_value IS NOT NULL AND raw_value >= 0
  ) WHERE rn = 1
), k AS (
  SELECT mpxn, account_id, energy,
         CAST(timezone('Europe/London', period_from) AS DATE) AS date,
         CASE WHEN energy = 'G' THEN round(raw_value * 1.02264 * 39.5 / 3.6, 5) ELSE raw_value END AS kwh
  FROM r
)
SELECT mpxn, date, max(account_id) AS account_id, max(energy) AS energy,
       CAST(sum(kwh) AS DECIMAL(18,5)) AS total_kwh, count(*) AS slots,
       CAST(date_diff('minute', timezone('Europe/London', date::TIMESTAMP),
                      timezone('Europe/London', (date + 1)::TIMESTAMP)) // 30 AS INTEGER) AS expected_slots,
       count(*) = date_diff('minute', timezone('Europe/London', date::TIMESTAMP),
                      timezone('Europe/London', (date + 1)::TIMESTAMP)) // 30 AS complete
FROM k GROUP BY mpxn, date
