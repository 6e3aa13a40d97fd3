-- Receivable, payable and advance reports stored at the latest such stamp, for DuckDB.
SELECT Id, TenantId, ReportId, CreateDate, Data
FROM report_data
WHERE ReportId IN (10, 11, 12)
  AND CreateDate = (SELECT MAX(CreateDate) FROM report_data WHERE ReportId IN (10, 11, 12))
