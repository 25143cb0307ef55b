-- Electricity agreement in force at the report instant per meter point.
SELECT mpxn, account_id, id AS agreement_id, product_code, tariff_code,
       CASE WHEN starts_with(upper(trim(tariff_code)), 'E-2R') THEN 'economy7'
            WHEN contains(upper(trim(tariff_code)), 'AGILE') THEN 'agile' ELSE 'variable' END AS tariff_type,
       valid_from, valid_to
FROM (
  SELECT *, row_number() OVER (PARTITION BY mpxn ORDER BY valid_from DESC, id) AS rn
  FROM agreement
  WHERE energy = 'E' AND valid_from <= TIMESTAMPTZ '2026-12-29 12:00:00+00' AND (valid_to IS NULL OR TIMESTAMPTZ '2026-12-29 12:00:00+00' < valid_to)
) WHERE rn = 1
