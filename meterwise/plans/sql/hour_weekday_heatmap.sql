-- Mean half-hourly (exact decimal mean, rounded half-up) electricity kWh per meter by local hour and weekday, last 45 days.
WITH r AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mpxn, period_from ORDER BY landed_at DESC, raw_value DESC, account_id DESC NULLS LAST, energy DESC NULLS LAST, period_to DESC NULLS LAST, unit DESC NULLS LAST) AS rn
    FROM consumption
    WHERE energy IN ('E') AND raw_value IS NOT NULL AND raw_value >= 0 AND period_from >= TIMESTAMPTZ '2026-12-29 12:00:00+00' - INTERVAL 45 DAY
  ) WHERE rn = 1
), l AS (
  SELECT mpxn, account_id, raw_value, timezone('Europe/London', period_from) AS lt FROM r
)
SELECT mpxn, CAST(hour(lt) AS INTEGER) AS hour, max(account_id) AS account_id,
       CAST((2 * sum(CAST(raw_value * 100000 AS HUGEINT)) FILTER (WHERE isodow(lt) = 1) + 10 * count(*) FILTER (WHERE isodow(lt) = 1)) // (20 * nullif(count(*) FILTER (WHERE isodow(lt) = 1), 0)) AS DECIMAL(18,0)) * 0.0001 AS monday,
       CAST((2 * sum(CAST(raw_value * 100000 AS HUGEINT)) FILTER (WHERE isodow(lt) = 2) + 10 * count(*) FILTER (WHERE isodow(lt) = 2)) // (20 * nullif(count(*) FILTER (WHERE isodow(lt) = 2), 0)) AS DECIMAL(18,0)) * 0.0001 AS tuesday,
       CAST((2 * sum(CAST(raw_value * 100000 AS HUGEINT)) FILTER (WHERE isodow(lt) = 3) + 10 * count(*) FILTER (WHERE isodow(lt) = 3)) // (20 * nullif(count(*) FILTER (WHERE isodow(lt) = 3), 0)) AS DECIMAL(18,0)) * 0.0001 AS wednesday,
       CAST((2 * sum(CAST(raw_value * 100000 AS HUGEINT)) FILTER (WHERE isodow(lt) = 4) + 10 * count(*) FILTER (WHERE isodow(lt) = 4)) // (20 * nullif(count(*) FILTER (WHERE isodow(lt) = 4), 0)) AS DECIMAL(18,0)) * 0.0001 AS thursday,
       CAST((2 * sum(CAST(raw_value * 100000 AS HUGEINT)) FILTER (WHERE isodow(lt) = 5) + 10 * count(*) FILTER (WHERE isodow(lt) = 5)) // (20 * nullif(count(*) FILTER (WHERE isodow(lt) = 5), 0)) AS DECIMAL(18,0)) * 0.0001 AS friday,
       CAST((2 * sum(CAST(raw_value * 100000 AS HUGEINT)) FILTER (WHERE isodow(lt) = 6) + 10 * count(*) FILTER (WHERE isodow(lt) = 6)) // (20 * nullif(count(*) FILTER (WHERE isodow(lt) = 6), 0)) AS DECIMAL(18,0)) * 0.0001 AS saturday,
       CAST((2 * sum(CAST(raw_value * 100000 AS HUGEINT)) FILTER (WHERE isodow(lt) = 7) + 10 * count(*) FILTER (WHERE isodow(lt) = 7)) // (20 * nullif(count(*) FILTER (WHERE isodow(lt) = 7), 0)) AS DECIMAL(18,0)) * 0.0001 AS sunday
FROM l GROUP BY mpxn, hour(lt)
