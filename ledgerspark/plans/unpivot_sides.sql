-- One row per non-zero debit or credit balance of every payload object, for DuckDB.
WITH objects AS (
    SELECT Id, unnest(CASE WHEN json_type(CAST(Data AS JSON)) = 'ARRAY' THEN json_extract(Data, '$[*]')
                           ELSE [CAST(Data AS JSON)] END) AS o
    FROM enova_amounts WHERE json_valid(Data)
),
sides AS (
    SELECT Id, 'Wn' AS Strona, CAST(json_extract_string(o, '$.SaldoWn') AS DECIMAL(12,2)) AS Saldo FROM objects
    UNION ALL
    SELECT Id, 'Ma' AS Strona, CAST(json_extract_string(o, '$.SaldoMa') AS DECIMAL(12,2)) AS Saldo FROM objects
)
SELECT Id, Strona, Saldo FROM sides WHERE Saldo <> 0
