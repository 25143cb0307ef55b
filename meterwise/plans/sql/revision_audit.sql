-- Half-hours whose value changed between deliveries.
SELECT mpxn, period_from, max(account_id) AS account_id,
       arg_min(raw_value, (landed_at, raw_value)) AS first_value,
       arg_max(raw_value, (landed_at, raw_value)) AS final_value,
       CAST(arg_max(raw_value, (landed_at, raw_value)) - arg_min(raw_value, (landed_at, raw_value)) AS DECIMAL(9,5)) AS change,
       count(*) AS deliveries, min(landed_at) AS first_landed, max(landed_at) AS final_landed
FROM consumption
WHERE energy IN ('E', 'G') AND raw_value IS NOT NULL AND raw_value >= 0
GROUP BY mpxn, period_from HAVING count(DISTINCT raw_value) > 1
