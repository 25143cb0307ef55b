-- Total electricity use and reporting meters per region and half-hour.
WITH r AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mpxn, period_from ORDER BY landed_at DESC, raw_value DESC, account_id DESC NULLS LAST, energy DESC NULLS LAST, period_to DESC NULLS LAST, unit DESC NULLS LAST) AS rn
    FROM consumption
    WHERE energy IN ('E') AND raw_value IS NOT NULL AND raw_value >= 0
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
)
SELECT reg.region, r.period_from, count(DISTINCT r.mpxn) AS meters, CAST(sum(r.raw_value) AS DECIMAL(18,5)) AS total_kwh
FROM r LEFT JOIN reg ON reg.account_id = r.account_id
GROUP BY ALL
