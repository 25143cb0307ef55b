-- Electricity kWh of every half-hour of every meter in the default range.
SELECT mpxn, period_from, account_id, raw_value AS est_kwh FROM (
  SELECT *, row_number() OVER (PARTITION BY mpxn, period_from ORDER BY landed_at DESC, raw_value DESC, account_id DESC NULLS LAST, energy DESC NULLS LAST, period_to DESC NULLS LAST, unit DESC NULLS LAST) AS rn
  FROM consumption
  WHERE energy = 'E' AND raw_value IS NOT NULL AND raw_value >= 0
    AND period_from >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND period_from < TIMESTAMPTZ '2027-01-01 00:00:00+00'
) WHERE rn = 1
