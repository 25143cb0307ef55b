-- Monthly electricity kWh per meter from the daily summary, the 12 calendar months to the report day.
SELECT mpxn, date_trunc('month', date)::DATE AS month, max(account_id) AS account_id,
       CAST(sum(total_kwh) AS DECIMAL(18,5)) AS monthly_kwh
FROM daily_consumption_summary
WHERE energy = 'E' AND date >= DATE '2026-01-01'
GROUP BY ALL
