-- Vendor invoices paid by at least two bank statements, for DuckDB.
WITH paid AS (
    SELECT DISTINCT CreditorId, BankStatementDetailId,
           trim(regexp_replace(lower(DocumentNumber), '[^\p{L}\p{Nd}]+', '/', 'g'), '/') AS Invoice
    FROM dimensions_accountant
    WHERE CreditorId IS NOT NULL
)
SELECT p.CreditorId, p.Invoice, COUNT(*) AS Statements, CAST(SUM(b.Amount) AS DECIMAL(28,2)) AS Paid,
       MIN(b.PaymentDate) AS FirstPaymentDate, MAX(b.PaymentDate) AS LastPaymentDate
FROM paid p
JOIN bank_statement_details b USING (BankStatementDetailId)
WHERE p.Invoice <> ''
GROUP BY p.CreditorId, p.Invoice
HAVING COUNT(*) >= 2
