-- Each cost position's share of its statement's position total, for DuckDB.
-- The share is computed in integer units of 1e-20, rounded half away from zero.
WITH totals AS (
    SELECT BankStatementDetailId AS sid, SUM(PositionAmount) AS DocumentAmount
    FROM dimensions_controlling
    WHERE BankStatementDetailId IS NOT NULL
    GROUP BY BankStatementDetailId
),
scaled AS (
    SELECT dc.BankStatementDetailId, dc.PositionAmount, t.DocumentAmount,
           CAST(dc.PositionAmount * 100 AS HUGEINT) AS p_c,
           CAST(t.DocumentAmount * 100 AS HUGEINT) AS t_c
    FROM dimensions_controlling dc
    LEFT JOIN totals t ON dc.BankStatementDetailId = t.sid
)
SELECT BankStatementDetailId, PositionAmount, CAST(DocumentAmount AS DECIMAL(28,2)) AS DocumentAmount,
       CAST(CAST(sign(p_c) * sign(t_c)
                 * ((2 * abs(p_c) * CAST('100000000000000000000' AS HUGEINT) + abs(t_c)) // (2 * abs(t_c)))
                 AS DECIMAL(38,0)) * CAST('0.00000000000000000001' AS DECIMAL(38,20)) AS DECIMAL(38,20))
           AS Percentage
FROM scaled
