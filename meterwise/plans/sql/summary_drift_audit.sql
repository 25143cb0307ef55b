-- Stored daily totals that differ from totals recomputed from readings.
WITH r AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mpxn, period_from ORDER BY landed_at DESC, raw_value DESC, account_id DESC NULLS LAST, energy DESC NULLS LAST, period_to DESC NULLS LAST, unit DESC NULLS LAST) AS rn
    FROM consumption
    WHERE energy IN ('E', 'G') AND raw_value IS NOT NULL AND raw_value >= 0
  ) WHERE rn = 1
), d AS (
  SELECT mpxn, CAST(timezone('Europe/London', period_from) AS DATE) AS date, CAST(sum(CASE WHEN energy = 'G' THEN round(raw_value * 1.02264 * 39.5 / 3.6, 5) ELSE raw_value END) AS DECIMAL(18,5)) AS recomputed_kwh,
         count(*) AS slots
  FROM r GROUP BY ALL
)
SELECT d.mpxn, d.date, s.total_kwh AS stored_kwh, d.recomputed_kwh,
       CAST(d.recomputed_kwh - s.total_kwh AS DECIMAL(19,5)) AS diff_kwh, d.slots
FROM d JOIN daily_consumption_summary s ON s.mpxn = d.mpxn AND s.date = d.date
WHERE s.total_kwh <> d.recomputed_kwh
