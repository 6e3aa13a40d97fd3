-- Turnover and balance figures of every balance payload object, for DuckDB.
WITH objects AS (
    SELECT Id, unnest(CASE WHEN json_type(CAST(Data AS JSON)) = 'ARRAY' THEN json_extract(Data, '$[*]')
                           ELSE [CAST(Data AS JSON)] END) AS o
    FROM enova_amounts WHERE json_valid(Data)
)
SELECT Id,
       CAST(json_extract_string(o, '$.ObrotyWn') AS DECIMAL(12,2)) AS ObrotyWn,
       CAST(json_extract_string(o, '$.ObrotyMa') AS DECIMAL(12,2)) AS ObrotyMa,
       CAST(json_extract_string(o, '$.SaldoWn') AS DECIMAL(12,2)) AS SaldoWn,
       CAST(json_extract_string(o, '$.SaldoMa') AS DECIMAL(12,2)) AS SaldoMa
FROM objects
