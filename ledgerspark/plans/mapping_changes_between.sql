-- Accounts whose mapping version differs between the earliest and the latest balance stamp, for DuckDB.
WITH a AS (
    SELECT v.AccountId, v.Id, m.MapEntryId
    FROM (SELECT AccountId, MAX(Id) AS Id FROM trial_balance_map_entries
          WHERE CreateDate <= (SELECT MIN(CreateDate) FROM trial_balance_amounts)
          GROUP BY AccountId) v
    JOIN trial_balance_map_entries m ON m.Id = v.Id
),
b AS (
    SELECT v.AccountId, v.Id, m.MapEntryId
    FROM (SELECT AccountId, MAX(Id) AS Id FROM trial_balance_map_entries
          WHERE CreateDate <= (SELECT MAX(CreateDate) FROM trial_balance_amounts)
          GROUP BY AccountId) v
    JOIN trial_balance_map_entries m ON m.Id = v.Id
)
SELECT coalesce(a.AccountId, b.AccountId) AS AccountId, a.Id AS IdAtS1, a.MapEntryId AS MapEntryIdAtS1,
       b.Id AS IdAtS2, b.MapEntryId AS MapEntryIdAtS2
FROM a FULL OUTER JOIN b ON a.AccountId IS NOT DISTINCT FROM b.AccountId
WHERE a.Id IS DISTINCT FROM b.Id
