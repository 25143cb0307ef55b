-- Forecast error against published half-hourly prices by region, product, source, days ahead.
SELECT f.region, p.product_code, f.source,
       CAST(floor((epoch(f.period_from) - epoch(f.fetched_at)) / 86400) AS INTEGER) AS days_ahead,
       count(*) AS n, avg(abs(f.forecast_unit_rate - p.unit_rate)) AS mae, avg(f.forecast_unit_rate - p.unit_rate) AS bias
FROM agile_forecast f JOIN product_rate p ON p.region = f.region AND p.valid_from = f.period_from
WHERE f.forecast_unit_rate IS NOT NULL AND contains(p.product_code, 'AGILE')
GROUP BY ALL
