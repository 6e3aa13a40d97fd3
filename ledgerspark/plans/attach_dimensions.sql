-- Statement pairs (statement x position x accountant record x key-account record), for DuckDB.
SELECT b.BankStatementDetailId, b.EnovaId, dc.PositionAmount, dc.CostAccountId,
       dc.DeferredAccountId, a.DimensionAccountantId, k.ExpenditureTypeId
FROM bank_statement_details b
LEFT JOIN dimensions_key_account k ON b.EnovaId = k.EnovaId
LEFT JOIN dimensions_controlling dc ON b.BankStatementDetailId = dc.BankStatementDetailId
LEFT JOIN dimensions_accountant a ON b.BankStatementDetailId = a.BankStatementDetailId
