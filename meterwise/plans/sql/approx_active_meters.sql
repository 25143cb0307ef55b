-- Distinct reporting meters per region, energy and local day (exact count).
WITH snap AS (
  SELECT account_id, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC) AS rn FROM account_snapshots
  ) WHERE rn = 1
), gsp AS (
  SELECT outcode, regexp_replace(arg_min(group_id, position), '^_', '') AS region FROM postcode_gsp GROUP BY outcode
), reg AS (
  SELECT s.account_id, gsp.region FROM snap s
  LEFT JOIN gsp ON gsp.outcode = split_part(upper(trim(s.payload.properties[1].postcode)), ' ', 1)
)
SELECT reg.region, c.energy, CAST(timezone('Europe/London', c.period_from) AS DATE) AS date,
       count(DISTINCT c.mpxn) AS active_meters
FROM consumption c LEFT JOIN reg ON reg.account_id = c.account_id
WHERE c.energy IN ('E', 'G') AND c.raw_value IS NOT NULL AND c.raw_value >= 0
GROUP BY ALL
