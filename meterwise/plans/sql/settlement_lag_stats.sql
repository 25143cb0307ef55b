-- Per local day: how many half-hours first landed within 24 h, 48 h or later.
WITH s AS (
  SELECT mpxn, period_from, arg_min(period_to, (landed_at, period_to)) AS period_to, min(landed_at) AS first_landed
  FROM consumption
  WHERE energy IN ('E', 'G') AND raw_value IS NOT NULL AND raw_value >= 0
  GROUP BY mpxn, period_from
), l AS (
  SELECT *, (epoch_us(first_landed) - epoch_us(period_to)) / 3600000000.0 AS h FROM s
)
SELECT CAST(timezone('Europe/London', period_from) AS DATE) AS date, count(*) AS slots,
       count(*) FILTER (WHERE h <= 24) AS within_24h, count(*) FILTER (WHERE h <= 48) AS within_48h,
       count(*) FILTER (WHERE h > 48) AS later, max(h) AS max_lag_hours
FROM l GROUP BY ALL
