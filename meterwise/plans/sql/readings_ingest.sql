-- Keyed readings table after ingesting every landed row (latest delivery wins).
SELECT account_id, mpxn, energy, energy || strftime(period_from, '%Y%m%d%H%M%S') AS id, period_from, period_to,
       raw_value, CASE WHEN energy = 'E' THEN 'kwh' ELSE 'm3' END AS unit,
       CAST(CASE WHEN energy = 'G' THEN round(raw_value * 1.02264 * 39.5 / 3.6, 5) ELSE raw_value END AS DECIMAL(8,5)) AS est_kwh, landed_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY mpxn, period_from ORDER BY landed_at DESC, raw_value DESC, account_id DESC NULLS LAST, energy DESC NULLS LAST, period_to DESC NULLS LAST, unit DESC NULLS LAST) AS rn
  FROM consumption
  WHERE energy IN ('E', 'G') AND raw_value IS NOT NULL AND raw_value >= 0
    AND period_to = period_from + INTERVAL 30 MINUTE
) WHERE rn = 1
