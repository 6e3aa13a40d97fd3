-- Per statement: the position amounts of its original amount, each rounded on its own,
-- summed and compared with the original amount, for DuckDB.  Integer cents; the share
-- to 20 decimals and amount x share to 6, then 2 - all half away from zero.
WITH totals AS (
    SELECT BankStatementDetailId AS sid, SUM(PositionAmount) AS DocumentAmount
    FROM dimensions_controlling
    WHERE BankStatementDetailId IS NOT NULL
    GROUP BY BankStatementDetailId
),
positions AS (
    SELECT b.BankStatementDetailId, b.OriginalCurrencyAmount,
           CAST(b.OriginalCurrencyAmount * 100 AS HUGEINT) AS a_c,
           CAST(dc.PositionAmount * 100 AS HUGEINT) AS p_c,
           CAST(t.DocumentAmount * 100 AS HUGEINT) AS t_c
    FROM bank_statement_details b
    JOIN dimensions_controlling dc ON dc.BankStatementDetailId = b.BankStatementDetailId
    JOIN totals t ON t.sid = b.BankStatementDetailId
),
shares AS (
    SELECT *,
           CASE WHEN p_c IS NULL OR t_c IS NULL THEN NULL
                ELSE sign(p_c) * sign(t_c)
                     * ((2 * abs(p_c) * CAST('100000000000000000000' AS HUGEINT) + abs(t_c)) // (2 * abs(t_c)))
           END AS share20
    FROM positions
),
micro AS (
    SELECT *, sign(a_c * share20) * ((2 * abs(a_c * share20) + CAST('10000000000000000' AS HUGEINT))
                                     // CAST('20000000000000000' AS HUGEINT)) AS m
    FROM shares
),
cents AS (
    SELECT *, CASE WHEN share20 IS NULL THEN a_c ELSE sign(m) * ((2 * abs(m) + 10000) // 20000) END AS r
    FROM micro
)
SELECT BankStatementDetailId, COUNT(*) AS Positions, any_value(OriginalCurrencyAmount) AS OriginalCurrencyAmount,
       CAST(SUM(r) / 100.0 AS DECIMAL(28,2)) AS Allocated,
       CAST((SUM(r) - any_value(a_c)) / 100.0 AS DECIMAL(28,2)) AS Residue
FROM cents
GROUP BY BankStatementDetailId
