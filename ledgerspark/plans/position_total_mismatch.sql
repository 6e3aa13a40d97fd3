-- Statements whose cost positions do not add up to their original amount, for DuckDB.
WITH totals AS (
    SELECT BankStatementDetailId, SUM(PositionAmount) AS DocumentAmount, COUNT(*) AS Positions
    FROM dimensions_controlling
    WHERE BankStatementDetailId IS NOT NULL
    GROUP BY BankStatementDetailId
)
SELECT b.BankStatementDetailId, b.OriginalCurrency, b.OriginalCurrencyAmount,
       CAST(t.DocumentAmount AS DECIMAL(28,2)) AS DocumentAmount,
       CAST(t.DocumentAmount - b.OriginalCurrencyAmount AS DECIMAL(28,2)) AS Difference,
       t.Positions
FROM bank_statement_details b
JOIN totals t ON t.BankStatementDetailId = b.BankStatementDetailId
WHERE t.DocumentAmount IS DISTINCT FROM b.OriginalCurrencyAmount
