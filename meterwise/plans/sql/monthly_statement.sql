-- Closed local months per meter; days without a priced reading pay the standing charge in force at local noon.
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
), rd AS (
  SELECT r.mpxn, r.period_from, r.account_id, r.energy, reg.region,
         CAST(CASE WHEN r.energy = 'G' THEN round(r.raw_value * 1.02264 * 39.5 / 3.6, 5) ELSE r.raw_value END AS DECIMAL(18,5)) AS kwh,
         CAST(timezone('Europe/London', r.period_from) AS DATE) AS date
  FROM r LEFT JOIN reg ON reg.account_id = r.account_id
), supplied AS (
  SELECT rd.*, a.id AS agreement_id, a.product_code, a.tariff_code
  FROM rd LEFT JOIN agreement a ON a.mpxn = rd.mpxn AND a.valid_from <= rd.period_from
       AND (a.valid_to IS NULL OR rd.period_from < a.valid_to)
  QUALIFY row_number() OVER (PARTITION BY rd.mpxn, rd.period_from ORDER BY a.valid_from DESC NULLS LAST, a.id) = 1
), priced AS (
  SELECT s.*, p.id AS rate_id, p.unit_rate, p.standing_charge, s.kwh * p.unit_rate AS pence
  FROM supplied s LEFT JOIN product_rate p ON p.product_code = s.product_code AND p.region = s.region
       AND p.valid_from <= s.period_from AND (p.valid_to IS NULL OR s.period_from < p.valid_to)
  QUALIFY row_number() OVER (PARTITION BY s.mpxn, s.period_from ORDER BY p.valid_from DESC NULLS LAST, p.id) = 1
), months AS (
  SELECT mpxn, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(account_id, period_from) AS account_id,
         arg_max(energy, period_from) AS energy, count(*) AS readings, count(*) FILTER (rate_id IS NULL) AS unpriced,
         sum(kwh) AS total_kwh, coalesce(sum(pence), 0) AS energy_pence
  FROM priced WHERE date < date_trunc('month', timezone('Europe/London', TIMESTAMPTZ '2026-12-29 12:00:00+00')) GROUP BY 1, 2
), days AS (
  SELECT mpxn, account_id, month, CAST(unnest(generate_series(month, last_day(month), INTERVAL 1 DAY)) AS DATE) AS date FROM months
), by_day AS (
  SELECT mpxn, date, greatest(max(standing_charge), 0) AS charge FROM priced WHERE rate_id IS NOT NULL GROUP BY 1, 2
), noons AS (
  SELECT d.mpxn, d.month, d.date, reg.region, timezone('Europe/London', d.date + INTERVAL 12 HOUR) AS noon, b.charge
  FROM days d LEFT JOIN by_day b USING (mpxn, date) LEFT JOIN reg ON reg.account_id = d.account_id
), at_noon AS (
  SELECT n.*, a.product_code FROM noons n LEFT JOIN agreement a ON a.mpxn = n.mpxn AND a.valid_from <= n.noon
       AND (a.valid_to IS NULL OR n.noon < a.valid_to)
  QUALIFY row_number() OVER (PARTITION BY n.mpxn, n.date ORDER BY a.valid_from DESC NULLS LAST, a.id) = 1
), charges AS (
  SELECT n.mpxn, n.month, coalesce(n.charge, p.standing_charge, 0) AS charge
  FROM at_noon n LEFT JOIN product_rate p ON p.product_code = n.product_code AND p.region = n.region
       AND p.valid_from <= n.noon AND (p.valid_to IS NULL OR n.noon < p.valid_to)
  QUALIFY row_number() OVER (PARTITION BY n.mpxn, n.date ORDER BY p.valid_from DESC NULLS LAST, p.id) = 1
), standing AS (SELECT mpxn, month, sum(charge) AS pence FROM charges GROUP BY 1, 2)
SELECT m.mpxn, m.month, m.account_id, m.energy, m.readings, m.unpriced, CAST(m.total_kwh AS DECIMAL(18,5)) AS total_kwh,
       CAST(round(m.energy_pence, 0) / 100 AS DECIMAL(18,2)) AS energy_gbp,
       CAST(round(s.pence, 0) / 100 AS DECIMAL(18,2)) AS standing_gbp,
       CAST(round(m.energy_pence + s.pence, 0) / 100 AS DECIMAL(18,2)) AS total_gbp
FROM months m JOIN standing s USING (mpxn, month)
