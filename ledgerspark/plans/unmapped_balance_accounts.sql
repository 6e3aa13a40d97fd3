-- Leaf profit-and-loss accounts with a non-zero balance that reach no thin-cap line,
-- per tenant and snapshot, for DuckDB.
WITH snapshots AS (
    SELECT DISTINCT a.TenantId, t.CreateDate
    FROM trial_balance_amounts t JOIN accounts a ON a.Id = t.AccountId
    WHERE a.TenantId IS NOT NULL AND t.CreateDate IS NOT NULL
),
pl AS (
    SELECT Id, TenantId, Node, Symbol,
           list_transform(list_filter(string_split(trim(Node), '/'), lambda x: x <> ''),
                          lambda x: CAST(x AS INTEGER)) AS path
    FROM accounts
    WHERE lower(rtrim(Type, ' ')) = 'wynikowe'
),
leaves AS (
    SELECT c.* FROM pl c
    WHERE NOT EXISTS (SELECT 1 FROM pl p
                      WHERE p.TenantId = c.TenantId AND len(p.path) > 0
                        AND p.path[1:len(p.path) - 1] = c.path)
),
balance_objects AS (
    SELECT s.TenantId, s.CreateDate, t.AccountId,
           unnest(CASE WHEN json_type(CAST(e.Data AS JSON)) = 'ARRAY' THEN json_extract(e.Data, '$[*]')
                       ELSE [CAST(e.Data AS JSON)] END) AS o
    FROM snapshots s
    JOIN leaves l ON l.TenantId = s.TenantId
    JOIN trial_balance_amounts t ON t.AccountId = l.Id AND t.CreateDate = s.CreateDate
    JOIN enova_amounts e ON e.Id = t.EnovaAmountId
    WHERE json_valid(e.Data)
),
with_balance AS (
    SELECT DISTINCT TenantId, CreateDate, AccountId
    FROM balance_objects
    WHERE coalesce(CAST(json_extract_string(o, '$.SaldoWn') AS DECIMAL(12,2)), 0) <> 0
       OR coalesce(CAST(json_extract_string(o, '$.SaldoMa') AS DECIMAL(12,2)), 0) <> 0
),
in_force AS (
    SELECT b.TenantId, b.CreateDate, b.AccountId, MAX(m.Id) AS VersionId
    FROM with_balance b
    LEFT JOIN trial_balance_map_entries m ON m.AccountId = b.AccountId AND m.CreateDate <= b.CreateDate
    GROUP BY b.TenantId, b.CreateDate, b.AccountId
),
payload_elements AS (
    SELECT v.TenantId, v.CreateDate, v.AccountId, unnest(json_extract(me.Data, '$[*]')) AS x
    FROM in_force v
    JOIN trial_balance_map_entries t ON t.Id = v.VersionId
    JOIN map_entries me ON me.Id = t.MapEntryId
    WHERE json_valid(me.Data)
),
reaching AS (
    SELECT DISTINCT TenantId, CreateDate, AccountId
    FROM payload_elements
    WHERE TRY_CAST(json_extract_string(x, '$.ReportId') AS DECIMAL(38,6)) IN (22, 27)
      AND lower(rtrim(json_extract_string(x, '$.Name'), ' ')) IN ('treenodedebitid', 'treenodecreditid')
)
SELECT v.TenantId, v.CreateDate, v.AccountId, a.Symbol,
       CASE WHEN v.VersionId IS NULL THEN 'no_version' ELSE 'no_line' END AS Reason
FROM in_force v
LEFT JOIN reaching r ON r.TenantId = v.TenantId AND r.CreateDate = v.CreateDate AND r.AccountId = v.AccountId
LEFT JOIN accounts a ON a.Id = v.AccountId
WHERE v.VersionId IS NULL OR r.AccountId IS NULL
