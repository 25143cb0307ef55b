-- Stored forecast after every landed fetch: primary unless it failed, latest fetch per slot.
WITH f AS (
  SELECT *, bool_or(source = 'primary' AND forecast_unit_rate IS NOT NULL) OVER (PARTITION BY region, fetched_at) AS p_ok
  FROM agile_forecast
), used AS (
  SELECT * FROM f WHERE forecast_unit_rate IS NOT NULL AND ((p_ok AND source = 'primary') OR (NOT p_ok AND source = 'fallback'))
)
SELECT region, period_from, region || '_' || strftime(period_from, '%Y%m%d%H%M') AS id, period_to,
       forecast_unit_rate, source, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY region, period_from ORDER BY fetched_at DESC) AS rn FROM used)
WHERE rn = 1
