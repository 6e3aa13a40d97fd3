-- Mapping version per account in force at the latest balance stamp, for DuckDB.
-- The highest version id wins; its payload id is fetched by joining back on that id.
WITH latest AS (
    SELECT AccountId, MAX(Id) AS Id, MAX(CreateDate) AS CreateDate
    FROM trial_balance_map_entries
    WHERE CreateDate <= (SELECT MAX(CreateDate) FROM trial_balance_amounts)
    GROUP BY AccountId
)
SELECT l.AccountId, l.Id, l.CreateDate, m.MapEntryId
FROM latest l JOIN trial_balance_map_entries m ON m.Id = l.Id
