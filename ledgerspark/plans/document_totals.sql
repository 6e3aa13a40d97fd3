-- Position total and position count per statement id, for DuckDB.
SELECT BankStatementDetailId,
       CAST(SUM(PositionAmount) AS DECIMAL(28,2)) AS DocumentAmount,
       COUNT(*) AS Positions
FROM dimensions_controlling
WHERE BankStatementDetailId IS NOT NULL
GROUP BY BankStatementDetailId
