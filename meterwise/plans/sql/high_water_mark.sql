-- Resume point per meter: latest landed end, else earliest contract start.
WITH landed AS (
  SELECT mpxn, min(period_from) FILTER (valid) AS first_from, max(period_to) FILTER (valid) AS last_to,
         count(DISTINCT period_from) FILTER (valid) AS slots, max(account_id) AS acc
  FROM (SELECT *, coalesce(energy IN ('E', 'G') AND raw_value IS NOT NULL, false) AS valid FROM consumption)
  GROUP BY mpxn
), c AS (
  SELECT mpxn, min(valid_from) AS contract_start, max(account_id) AS acc FROM agreement GROUP BY mpxn
)
SELECT coalesce(c.mpxn, landed.mpxn) AS mpxn, coalesce(c.acc, landed.acc) AS account_id, c.contract_start,
       landed.first_from, landed.last_to, coalesce(landed.slots, 0) AS slots,
       coalesce(landed.last_to, c.contract_start) AS resume_from
FROM c FULL OUTER JOIN landed ON c.mpxn = landed.mpxn
