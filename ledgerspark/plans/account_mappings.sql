-- Account, report line and side rows of the mapping payloads in force of one snapshot (the tenant and stamp with the most balance rows;
-- ties: lowest tenant, earliest stamp), for DuckDB.  Same chain as
-- thin_cap_reports_all.sql.
WITH snapshots AS (
    SELECT a.TenantId, t.CreateDate
    FROM trial_balance_amounts t JOIN accounts a ON a.Id = t.AccountId
    WHERE a.TenantId IS NOT NULL AND t.CreateDate IS NOT NULL
    GROUP BY a.TenantId, t.CreateDate
    ORDER BY COUNT(*) DESC, a.TenantId, t.CreateDate
    LIMIT 1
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
)
SELECT AccountId, TreeNodeId, Strona
FROM mappings
