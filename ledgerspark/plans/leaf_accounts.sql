-- Profit-and-loss accounts with no profit-and-loss child in the same tenant, for DuckDB.
WITH pl AS (
    SELECT Id, TenantId, Node, Symbol,
           list_transform(list_filter(string_split(trim(Node), '/'), lambda x: x <> ''),
                          lambda x: CAST(x AS INTEGER)) AS path
    FROM accounts
    WHERE lower(rtrim(Type, ' ')) = 'wynikowe'
)
SELECT c.Id, c.TenantId, c.Node, c.Symbol
FROM pl c
WHERE NOT EXISTS (SELECT 1 FROM pl p
                  WHERE p.TenantId = c.TenantId AND len(p.path) > 0
                    AND p.path[1:len(p.path) - 1] = c.path)
