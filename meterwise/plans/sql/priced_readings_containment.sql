-- Every reading priced by the agreement and rate whose half-open range contains it.
WITH r AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mpxn, period_from ORDER BY landed_at DESC, raw_value DESC, account_id DESC NULLS LAST, energy DESC NULLS LAST, period_to DESC NULLS LAST, unit DESC NULLS LAST) AS rn
    FROM consumption
    WHERE energy IN ('E', 'G') AND raw_value IS NOT NULL AND raw_value >= 0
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
  SELECT r.mpxn, r.period_from, r.account_id, CASE WHEN r.energy = 'G' THEN round(r.raw_value * 1.02264 * 39.5 / 3.6, 5) ELSE r.raw_value END AS kwh,
         a.id AS agreement_id, a.product_code, reg.region
  FROM r JOIN agreement a ON a.mpxn = r.mpxn AND a.valid_from <= r.period_from
       AND (a.valid_to IS NULL OR r.period_from < a.valid_to)
  JOIN reg ON reg.account_id = r.account_id
)
SELECT ra.mpxn, ra.period_from, ra.agreement_id, pr.id AS rate_id, ra.account_id, CAST(ra.kwh AS DECIMAL(18,5)) AS kwh,
       pr.unit_rate, pr.standing_charge, CAST(ra.kwh * pr.unit_rate AS DECIMAL(38,11)) AS cost_pence
FROM ra JOIN product_rate pr ON pr.product_code = ra.product_code AND pr.region = ra.region
  AND pr.valid_from <= ra.period_from AND (pr.valid_to IS NULL OR ra.period_from < pr.valid_to)
