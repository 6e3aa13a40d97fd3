-- Statutory position of each report row of one snapshot (the tenant and stamp with the most balance rows;
-- ties: lowest tenant, earliest stamp), for DuckDB.  Same chain as
-- thin_cap_reports_all.sql.
WITH snapshots AS (
    SELECT a.TenantId, t.CreateDate
    FROM trial_balance_amounts t JOIN accounts a ON a.Id = t.AccountId
    WHERE a.TenantId IS NOT NULL AND t.CreateDate IS NOT NULL
    GROUP BY a.TenantId, t.CreateDate
    ORDER BY COUNT(*) DESC, a.TenantId, t.CreateDate
    LIMIT 1
),
pl AS (
    SELECT Id, TenantId, Node, Symbol,
           list_transform(list_filter(string_split(trim(Node), '/'), lambda x: x <> ''),
                          lambda x: CAST(x AS INTEGER)) AS path
    FROM accounts
    WHERE lower(rtrim(Type, ' ')) = 'wynikowe'
),
leaves AS (
    SELECT c.* FROM pl c
    WHERE NOT EXISTS (SELECT 1 FROM pl p
                      WHERE p.TenantId = c.TenantId AND len(p.path) > 0
                        AND p.path[1:len(p.path) - 1] = c.path)
),
versions AS (
    SELECT s.TenantId, s.CreateDate, m.AccountId, MAX(m.Id) AS VersionId
    FROM snapshots s
    JOIN leaves l ON l.TenantId = s.TenantId
    JOIN trial_balance_map_entries m ON m.AccountId = l.Id AND m.CreateDate <= s.CreateDate
    GROUP BY s.TenantId, s.CreateDate, m.AccountId
),
with_data AS (
    SELECT v.TenantId, v.CreateDate, v.AccountId, me.Data
    FROM versions v
    JOIN trial_balance_map_entries t ON t.Id = v.VersionId
    JOIN map_entries me ON me.Id = t.MapEntryId
),
elements AS (
    SELECT TenantId, CreateDate, AccountId, unnest(json_extract(Data, '$[*]')) AS e
    FROM with_data WHERE json_valid(Data)
),
mappings AS (
    SELECT TenantId, CreateDate, AccountId,
           CAST(json_extract_string(e, '$.Value') AS INTEGER) AS TreeNodeId,
           CASE lower(rtrim(json_extract_string(e, '$.Name'), ' '))
                WHEN 'treenodedebitid' THEN 'Wn' WHEN 'treenodecreditid' THEN 'Ma' END AS Strona
    FROM elements
    WHERE TRY_CAST(json_extract_string(e, '$.ReportId') AS DECIMAL(38,6)) IN (22, 27)
),
amounts AS (
    SELECT v.TenantId, v.CreateDate, t.AccountId, e.Data
    FROM versions v
    JOIN trial_balance_amounts t ON t.AccountId = v.AccountId AND t.CreateDate = v.CreateDate
    JOIN enova_amounts e ON e.Id = t.EnovaAmountId
),
objects AS (
    SELECT TenantId, CreateDate, AccountId,
           unnest(CASE WHEN json_type(CAST(Data AS JSON)) = 'ARRAY' THEN json_extract(Data, '$[*]')
                       ELSE [CAST(Data AS JSON)] END) AS o
    FROM amounts WHERE json_valid(Data)
),
sides AS (
    SELECT TenantId, CreateDate, AccountId, 'Wn' AS Strona,
           CAST(json_extract_string(o, '$.SaldoWn') AS DECIMAL(12,2)) AS Saldo FROM objects
    UNION ALL
    SELECT TenantId, CreateDate, AccountId, 'Ma' AS Strona,
           CAST(json_extract_string(o, '$.SaldoMa') AS DECIMAL(12,2)) AS Saldo FROM objects
),
summed AS (
    SELECT m.TenantId, m.CreateDate, m.AccountId, m.TreeNodeId, SUM(-s.Saldo) AS Saldo
    FROM mappings m
    JOIN sides s ON s.TenantId = m.TenantId AND s.CreateDate = m.CreateDate
                AND s.AccountId = m.AccountId AND s.Strona = m.Strona
    WHERE s.Saldo <> 0
    GROUP BY m.TenantId, m.CreateDate, m.AccountId, m.TreeNodeId
),
positions AS (
    SELECT s.TenantId, s.CreateDate, tn.Id, a.Symbol, a.Name, tn.Description, tn.IsNegative,
           tn.ReportNode, s.Saldo
    FROM summed s
    JOIN tree_nodes tn ON tn.Id = s.TreeNodeId
    JOIN accounts a ON a.Id = s.AccountId
),
merged AS (
    SELECT TenantId, CreateDate, Id, '' AS Symbol, '' AS Name, SUM(Saldo) AS Saldo
    FROM positions
    GROUP BY TenantId, CreateDate, Id, IsNegative, Description, ReportNode
    UNION ALL
    SELECT TenantId, CreateDate, Id, Symbol, Name, Saldo FROM positions
),
lines AS (
    SELECT Id, Node, ReportNode, Description, IsNegative,
           list_transform(list_filter(string_split(trim(Node), '/'), lambda x: x <> ''),
                          lambda x: CAST(x AS INTEGER)) AS npath,
           list_transform(list_filter(string_split(trim(ReportNode), '/'), lambda x: x <> ''),
                          lambda x: CAST(x AS INTEGER)) AS rpath
    FROM tree_nodes
    WHERE ReportId IN (22, 27) AND Id NOT IN (202)
),
filled AS (
    SELECT s.TenantId, s.CreateDate, r.Id, r.Node, r.npath, r.ReportNode, r.rpath,
           r.Description, r.IsNegative, v.Symbol, v.Name, coalesce(v.Saldo, 0) AS Saldo
    FROM snapshots s
    CROSS JOIN lines r
    LEFT JOIN merged v ON v.TenantId = s.TenantId AND v.CreateDate = s.CreateDate AND v.Id = r.Id
),
calculated AS (
    SELECT p.TenantId, p.CreateDate, p.Id, p.Node, p.ReportNode, p.Description, p.Symbol, p.Name, p.IsNegative,
           CASE WHEN SUM(p.Saldo) = 0 THEN SUM(c.Saldo) * 0.5 ELSE SUM(p.Saldo) END AS SaldoCount
    FROM filled p
    LEFT JOIN filled c
           ON c.TenantId = p.TenantId AND c.CreateDate = p.CreateDate AND len(p.npath) = 1
          AND c.rpath[1:len(p.rpath)] = p.rpath
    WHERE p.Id <> 1
    GROUP BY p.TenantId, p.CreateDate, p.Id, p.Node, p.ReportNode, p.Description, p.Symbol,
             p.Name, p.IsNegative
),
classified AS (
    SELECT *,
           lower(rtrim(Description, ' ')) AS d,
           coalesce(rtrim(Symbol, ' '), '') = '' AS subtotal,
           coalesce(rtrim(Symbol, ' '), '') <> '' AS account
    FROM calculated
),
numbered AS (
    SELECT *,
        CASE
            WHEN d = lower('LIMIT | Thin cap') THEN 1
            WHEN d = lower('Koszty finansowania dłużnego') AND Id = 336 THEN 2
            WHEN d = lower('Odsetki  zapłacone') AND subtotal THEN 3
            WHEN d = lower('Odsetki  zapłacone') AND account THEN 4
            WHEN d = lower('Odsetki uznane za zapłacone (w tym skapitalizowane)') AND subtotal THEN 5
            WHEN d = lower('Odsetki uznane za zapłacone (w tym skapitalizowane)') AND account THEN 6
            WHEN d = lower('Odsetki ujęte w wartości ŚT lub WNiP - odsetkowa część odpisu amortyzacyjnego') AND subtotal THEN 7
            WHEN d = lower('Odsetki ujęte w wartości ŚT lub WNiP - odsetkowa część odpisu amortyzacyjnego') AND account THEN 8
            WHEN d = lower('Opłaty') AND subtotal THEN 9
            WHEN d = lower('Opłaty') AND account THEN 10
            WHEN d = lower('Prowizje') AND subtotal THEN 11
            WHEN d = lower('Prowizje') AND account THEN 12
            WHEN d = lower('Premie') AND subtotal THEN 13
            WHEN d = lower('Premie') AND account THEN 14
            WHEN d = lower('Inne koszty związane z finansowaniem') AND subtotal THEN 15
            WHEN d = lower('Inne koszty związane z finansowaniem') AND account THEN 16
            WHEN d = lower('Część odsetkowa raty leasingowej') AND subtotal THEN 17
            WHEN d = lower('Część odsetkowa raty leasingowej') AND account THEN 18
            WHEN d = lower('Kary i opłaty za opóźnienie w spłacie zobowiązań') AND subtotal THEN 19
            WHEN d = lower('Kary i opłaty za opóźnienie w spłacie zobowiązań') AND account THEN 20
            WHEN d = lower('Koszty zabezpieczenia zobowiązań') AND subtotal THEN 21
            WHEN d = lower('Koszty zabezpieczenia zobowiązań') AND account THEN 22
            WHEN d = lower('Różnice kursowe od odsetek zapłaconych i uznanych za zapłacone') AND subtotal THEN 23
            WHEN d = lower('Różnice kursowe od odsetek zapłaconych i uznanych za zapłacone') AND account THEN 24
            WHEN d = lower('Przychody finansowania dłużnego') AND subtotal THEN 25
            WHEN d = lower('Przychody finansowania dłużnego') AND account THEN 26
            WHEN d = lower('Odsetki  otrzymane') AND subtotal THEN 27
            WHEN d = lower('Odsetki  otrzymane') AND account THEN 28
            WHEN d = lower('Odsetki uznane za otrzymane (również skapitalizowane)') AND subtotal THEN 29
            WHEN d = lower('Odsetki uznane za otrzymane (również skapitalizowane)') AND account THEN 30
            WHEN d = lower('Inne przychody równoważne ekonomicznie odsetkom odpowiadające kosztom finansowania dłużnego') AND subtotal THEN 31
            WHEN d = lower('Inne przychody równoważne ekonomicznie odsetkom odpowiadające kosztom finansowania dłużnego') AND account THEN 32
            WHEN d = lower('Różnice kursowe od odsetek otrzymanych i uznanych za otrzymane') AND subtotal THEN 33
            WHEN d = lower('Różnice kursowe od odsetek otrzymanych i uznanych za otrzymane') AND account THEN 34
            WHEN d = lower('Nadwyżka kosztów finansowania dłużnego') AND subtotal THEN 35
            WHEN d = lower('Nadwyżka kosztów finansowania dłużnego') AND account THEN 36
            WHEN d = lower('EBITDA') THEN 37
            WHEN d = lower('Przychody podatkowe') THEN 38
            WHEN d = lower('Odsetkowe przychody podatkowe') AND subtotal THEN 39
            WHEN d = lower('Odsetkowe przychody podatkowe') AND account THEN 40
            WHEN d = lower('Koszty podatkowe') THEN 41
            WHEN d = lower('Amortyzacja') AND subtotal THEN 42
            WHEN d = lower('Amortyzacja') AND account THEN 43
            WHEN d = lower('Koszty finansowania dłużnego') AND subtotal THEN 44
            WHEN d = lower('Koszty finansowania dłużnego') AND account THEN 45
        END AS PositionId
    FROM classified
)
SELECT Id, Node, Description, Symbol, CAST(PositionId AS INTEGER) AS PositionId
FROM numbered
