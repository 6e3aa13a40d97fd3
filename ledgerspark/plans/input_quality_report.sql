-- Counts of input rows the ledger jobs treat specially, for DuckDB.
SELECT 'dimensions_controlling' AS TableName, 'null_statement' AS CheckName,
       (SELECT COUNT(*) FROM dimensions_controlling WHERE BankStatementDetailId IS NULL) AS Failing
UNION ALL
SELECT 'dimensions_controlling', 'orphan_statement',
       (SELECT COUNT(*) FROM dimensions_controlling dc
        WHERE dc.BankStatementDetailId IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM bank_statement_details b
                          WHERE b.BankStatementDetailId = dc.BankStatementDetailId))
UNION ALL
SELECT 'dimensions_controlling', 'repeated_row',
       (SELECT COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM dimensions_controlling))
        FROM dimensions_controlling)
UNION ALL
SELECT 'dimensions_accountant', 'extra_record',
       (SELECT coalesce(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM dimensions_accountant
                                             WHERE BankStatementDetailId IS NOT NULL
                                             GROUP BY BankStatementDetailId))
UNION ALL
SELECT 'dimensions_key_account', 'extra_record',
       (SELECT coalesce(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM dimensions_key_account
                                             GROUP BY EnovaId))
UNION ALL
SELECT 'trial_balance_amounts', 'extra_record',
       (SELECT coalesce(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM trial_balance_amounts
                                             GROUP BY AccountId, CreateDate))
UNION ALL
SELECT 'map_entries', 'bad_json',
       (SELECT COUNT(*) FROM map_entries
        WHERE Data IS NULL OR NOT json_valid(Data)
           OR (json_type(CAST(Data AS JSON)) = 'ARRAY' AND json_array_length(Data) = 0))
UNION ALL
SELECT 'enova_amounts', 'bad_json',
       (SELECT COUNT(*) FROM enova_amounts
        WHERE Data IS NULL OR NOT json_valid(Data)
           OR (json_type(CAST(Data AS JSON)) = 'ARRAY' AND json_array_length(Data) = 0))
UNION ALL
SELECT 'report_data', 'bad_json',
       (SELECT COUNT(*) FROM report_data
        WHERE Data IS NULL OR NOT json_valid(Data)
           OR (json_type(CAST(Data AS JSON)) = 'ARRAY' AND json_array_length(Data) = 0))
