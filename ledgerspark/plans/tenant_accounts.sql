-- Profit-and-loss accounts of every tenant, for DuckDB.
SELECT Id, TenantId, Node, Symbol
FROM accounts
WHERE lower(rtrim(Type, ' ')) = 'wynikowe'
