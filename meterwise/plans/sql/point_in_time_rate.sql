-- Unit rate and standing charge in force at the report instant per electricity meter.
WITH snap AS (
  SELECT account_id, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC) AS rn FROM account_snapshots
  ) WHERE rn = 1
), gsp AS (
  SELECT outcode, regexp_replace(arg_min(group_id, position), '^_', '') AS region FROM postcode_gsp GROUP BY outcode
), reg AS (
  SELECT s.account_id, gsp.region FROM snap s
  LEFT JOIN gsp ON gsp.outcode = split_part(upper(trim(s.payload.properties[1].postcode)), ' ', 1)
), cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mpxn ORDER BY valid_from DESC, id) AS rn
    FROM agreement
    WHERE energy = 'E' AND valid_from <= TIMESTAMPTZ '2026-12-29 12:00:00+00' AND (valid_to IS NULL OR TIMESTAMPTZ '2026-12-29 12:00:00+00' < valid_to)
  ) WHERE rn = 1
), live AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_code, region ORDER BY valid_from DESC, id DESC) AS rn
    FROM product_rate WHERE valid_from <= TIMESTAMPTZ '2026-12-29 12:00:00+00' AND (valid_to IS NULL OR TIMESTAMPTZ '2026-12-29 12:00:00+00' < valid_to)
  ) WHERE rn = 1
)
SELECT c.mpxn, c.account_id, reg.region, c.product_code, l.valid_from AS rate_valid_from, l.unit_rate, l.standing_charge
FROM cur c LEFT JOIN reg USING (account_id)
LEFT JOIN live l ON l.product_code = c.product_code AND l.region = reg.region
