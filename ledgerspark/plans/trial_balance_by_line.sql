-- Mapped balances per report line, tenant and snapshot (before any roll-up), for DuckDB.
-- Same chain as thin_cap_reports_all.sql up to the per-account line balances.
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
versions AS (
    SELECT s.TenantId, s.CreateDate, m.AccountId, MAX(m.Id) AS VersionId
    FROM snapshots s
    JOIN leaves l ON l.TenantId = s.TenantId
    JOIN trial_balance_map_entries m ON m.AccountId = l.Id AND m.CreateDate <= s.CreateDate
    GROUP BY s.TenantId, s.CreateDate, m.AccountId
),
with_data AS (
    SELECT v.TenantId, v.CreateDate, v.AccountId, me.Data
    FROM versions v
    JOIN trial_balance_map_entries t ON t.Id = v.VersionId
    JOIN map_entries me ON me.Id = t.MapEntryId
),
elements AS (
    SELECT TenantId, CreateDate, AccountId, unnest(json_extract(Data, '$[*]')) AS e
    FROM with_data WHERE json_valid(Data)
),
mappings AS (
    SELECT TenantId, CreateDate, AccountId,
           CAST(json_extract_string(e, '$.Value') AS INTEGER) AS TreeNodeId,
           CASE lower(rtrim(json_extract_string(e, '$.Name'), ' '))
                WHEN 'treenodedebitid' THEN 'Wn' WHEN 'treenodecreditid' THEN 'Ma' END AS Strona
    FROM elements
    WHERE TRY_CAST(json_extract_string(e, '$.ReportId') AS DECIMAL(38,6)) IN (22, 27)
),
amounts AS (
    SELECT v.TenantId, v.CreateDate, t.AccountId, e.Data
    FROM versions v
    JOIN trial_balance_amounts t ON t.AccountId = v.AccountId AND t.CreateDate = v.CreateDate
    JOIN enova_amounts e ON e.Id = t.EnovaAmountId
),
objects AS (
    SELECT TenantId, CreateDate, AccountId,
           unnest(CASE WHEN json_type(CAST(Data AS JSON)) = 'ARRAY' THEN json_extract(Data, '$[*]')
                       ELSE [CAST(Data AS JSON)] END) AS o
    FROM amounts WHERE json_valid(Data)
),
sides AS (
    SELECT TenantId, CreateDate, AccountId, 'Wn' AS Strona,
           CAST(json_extract_string(o, '$.SaldoWn') AS DECIMAL(12,2)) AS Saldo FROM objects
    UNION ALL
    SELECT TenantId, CreateDate, AccountId, 'Ma' AS Strona,
           CAST(json_extract_string(o, '$.SaldoMa') AS DECIMAL(12,2)) AS Saldo FROM objects
),
summed AS (
    SELECT m.TenantId, m.CreateDate, m.AccountId, m.TreeNodeId, SUM(-s.Saldo) AS Saldo
    FROM mappings m
    JOIN sides s ON s.TenantId = m.TenantId AND s.CreateDate = m.CreateDate
                AND s.AccountId = m.AccountId AND s.Strona = m.Strona
    WHERE s.Saldo <> 0
    GROUP BY m.TenantId, m.CreateDate, m.AccountId, m.TreeNodeId
)
SELECT TenantId, CreateDate, TreeNodeId, CAST(SUM(Saldo) AS DECIMAL(32,2)) AS Saldo,
       COUNT(DISTINCT AccountId) AS Accounts
FROM summed
GROUP BY TenantId, CreateDate, TreeNodeId
