-- Bank statements with no cost position, for DuckDB.
SELECT b.BankStatementDetailId, b.PaymentDate, b.OriginalCurrencyAmount, b.OriginalCurrency,
       EXISTS (SELECT 1 FROM dimensions_accountant a
               WHERE a.BankStatementDetailId = b.BankStatementDetailId) AS HasAccountant,
       (b.EnovaId IS NOT NULL AND EXISTS (SELECT 1 FROM dimensions_key_account k
                                          WHERE k.EnovaId = b.EnovaId)) AS HasKeyAccount
FROM bank_statement_details b
WHERE NOT EXISTS (SELECT 1 FROM dimensions_controlling dc
                  WHERE dc.BankStatementDetailId = b.BankStatementDetailId)
