-- Supply region per account from the first postcode of its latest payload.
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
SELECT s.account_id, upper(trim(s.payload.properties[1].postcode)) AS postcode,
       split_part(upper(trim(s.payload.properties[1].postcode)), ' ', 1) AS outcode, reg.region
FROM snap s JOIN reg USING (account_id)
