-- Current billing period per account from its latest billing payload.
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id
                                 ORDER BY fetched_at DESC, current_period_start DESC, is_fixed DESC) AS rn
    FROM billing_options
  ) WHERE rn = 1
)
SELECT account_id, CAST(current_period_start - INTERVAL 1 DAY AS DATE) AS period_start,
       CAST(CASE WHEN is_fixed THEN current_period_end - INTERVAL 1 DAY
            ELSE (current_period_start - INTERVAL 1 DAY) + INTERVAL 1 MONTH - INTERVAL 1 DAY END AS DATE) AS period_end,
       is_fixed
FROM l WHERE NOT (is_fixed AND current_period_end IS NULL)
