-- Gaps between a closed rate window and the next one of the same product and region.
WITH n AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY product_code, region ORDER BY valid_from, id) AS nxt FROM product_rate
)
SELECT product_code, region, valid_to AS gap_from, nxt AS gap_to,
       CAST(floor((epoch(nxt) - epoch(valid_to)) / 60) AS BIGINT) AS gap_minutes
FROM n WHERE valid_to IS NOT NULL AND nxt > valid_to
