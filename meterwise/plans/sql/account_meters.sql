-- One row per meter point of each account's latest payload, first property only.
WITH snap AS (
  SELECT account_id, fetched_at, payload.properties[1] AS p FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC) AS rn FROM account_snapshots
  ) WHERE rn = 1 AND len(payload.properties) > 0
), e AS (
  SELECT account_id, fetched_at, p.postcode AS postcode, 'E' AS energy, unnest(range(len(p.electricity_meter_points))) AS i,
         p.electricity_meter_points AS lst_e, NULL AS lst_g
  FROM snap
), g AS (
  SELECT account_id, fetched_at, p.postcode AS postcode, 'G' AS energy, unnest(range(len(p.gas_meter_points))) AS i,
         p.gas_meter_points AS lst_g
  FROM snap
)
SELECT account_id, energy, CAST(i AS INTEGER) AS position, lst_e[i + 1].mpan AS mpxn,
       CAST(coalesce(len(lst_e[i + 1].meters), 0) AS INTEGER) AS serials, lst_e[i + 1].meters[1].serial_number AS first_serial,
       CAST(coalesce(len(lst_e[i + 1].agreements), 0) AS INTEGER) AS agreements, upper(trim(postcode)) AS postcode, fetched_at
FROM e
UNION ALL
SELECT account_id, energy, CAST(i AS INTEGER), lst_g[i + 1].mprn,
       CAST(coalesce(len(lst_g[i + 1].meters), 0) AS INTEGER), lst_g[i + 1].meters[1].serial_number,
       CAST(coalesce(len(lst_g[i + 1].agreements), 0) AS INTEGER), upper(trim(postcode)), fetched_at
FROM g
