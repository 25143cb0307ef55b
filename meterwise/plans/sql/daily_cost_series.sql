-- Daily electricity cost of complete local days over the 45 UTC days before the report day,
-- priced by the latest-starting rate of the agreed product in the account's region.
WITH r AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mpxn, period_from ORDER BY landed_at DESC, raw_value DESC, account_id DESC NULLS LAST, energy DESC NULLS LAST, period_to DESC NULLS LAST, unit DESC NULLS LAST) AS rn
    FROM consumption
    WHERE energy = 'E' AND raw_value IS NOT NULL AND raw_value >= 0
      AND period_from >= TIMESTAMPTZ '2026-12-29 00:00:00+00' - INTERVAL 45 DAY
      AND period_from < TIMESTAMPTZ '2026-12-29 00:00:00+00'
  ) WHERE rn = 1
), snap AS (
  SELECT account_id, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC) AS rn FROM account_snapshots
  ) WHERE rn = 1
), gsp AS (
  SELECT outcode, regexp_replace(arg_min(group_id, position), '^_', '') AS region FROM postcode_gsp GROUP BY outcode
), reg AS (
  SELECT s.account_id, gsp.region FROM snap s
  LEFT JOIN gsp ON gsp.outcode = split_part(upper(trim(s.payload.properties[1].postcode)), ' ', 1)
), ra AS (
  SELECT r.mpxn, r.period_from, r.raw_value, r.account_id, a.product_code, reg.region
  FROM r JOIN agreement a ON a.mpxn = r.mpxn AND a.valid_from <= r.period_from
       AND (a.valid_to IS NULL OR r.period_from < a.valid_to)
  JOIN reg ON reg.account_id = r.account_id
), p AS (
  SELECT ra.*, pr.unit_rate, pr.standing_charge
  FROM ra ASOF JOIN product_rate pr
    ON pr.product_code = ra.product_code AND pr.region = ra.region AND pr.valid_from <= ra.period_from
), d AS (
  SELECT mpxn, CAST(timezone('Europe/London', period_from) AS DATE) AS date, max(account_id) AS account_id,
         count(*) AS n, sum(raw_value * unit_rate) + max(standing_charge) AS pence
  FROM p GROUP BY ALL
)
SELECT mpxn, date, account_id, CAST(round(pence, 0) AS DECIMAL(14,0)) * 0.01 AS cost_gbp
FROM d
WHERE n = date_diff('minute', timezone('Europe/London', date::TIMESTAMP),
                    timezone('Europe/London', (date + 1)::TIMESTAMP)) // 30
