-- Net balance of every account and everything beneath it, per tenant and stamp, for DuckDB.
-- Plain form: a theta join of each account with the balance rows of accounts at or under it.
WITH acc AS (
    SELECT Id, TenantId, Symbol, Node,
           list_transform(list_filter(string_split(trim(Node), '/'), lambda x: x <> ''),
                          lambda x: CAST(x AS INTEGER)) AS path
    FROM accounts
),
objects AS (
    SELECT Id, unnest(CASE WHEN json_type(CAST(Data AS JSON)) = 'ARRAY' THEN json_extract(Data, '$[*]')
                           ELSE [CAST(Data AS JSON)] END) AS o
    FROM enova_amounts WHERE json_valid(Data)
),
net AS (
    SELECT Id, SUM(coalesce(CAST(json_extract_string(o, '$.SaldoWn') AS DECIMAL(12,2)), 0)
                   - coalesce(CAST(json_extract_string(o, '$.SaldoMa') AS DECIMAL(12,2)), 0)) AS n
    FROM objects GROUP BY Id
),
rows AS (
    SELECT a.TenantId, t.CreateDate, t.AccountId, a.Node, a.path, coalesce(net.n, 0) AS n
    FROM trial_balance_amounts t
    JOIN acc a ON a.Id = t.AccountId
    LEFT JOIN net ON net.Id = t.EnovaAmountId
    WHERE a.TenantId IS NOT NULL AND t.CreateDate IS NOT NULL
),
snapshots AS (SELECT DISTINCT TenantId, CreateDate FROM rows)
SELECT s.TenantId, s.CreateDate, a.Id AS AccountId, a.Symbol,
       CAST(coalesce(SUM(r.n), 0) AS DECIMAL(38,2)) AS Balance, COUNT(r.AccountId) AS Rows
FROM acc a
JOIN snapshots s ON s.TenantId = a.TenantId
LEFT JOIN rows r ON r.TenantId = a.TenantId AND r.CreateDate = s.CreateDate
     AND ((a.Node IS NULL AND r.AccountId = a.Id)
          OR (a.Node IS NOT NULL AND r.Node IS NOT NULL AND r.path[1:len(a.path)] = a.path))
GROUP BY s.TenantId, s.CreateDate, a.Id, a.Symbol
