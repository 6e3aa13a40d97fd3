-- Top-level report lines paired with every line at or under their aggregation path, for DuckDB.
WITH lines AS (
    SELECT Id,
           list_transform(list_filter(string_split(trim(Node), '/'), lambda x: x <> ''),
                          lambda x: CAST(x AS INTEGER)) AS npath,
           list_transform(list_filter(string_split(trim(ReportNode), '/'), lambda x: x <> ''),
                          lambda x: CAST(x AS INTEGER)) AS rpath
    FROM tree_nodes
    WHERE ReportId IN (22, 27) AND Id NOT IN (202)
)
SELECT DISTINCT p.Id AS TopId, c.Id AS DescendantId
FROM lines p JOIN lines c ON len(p.npath) = 1 AND c.rpath[1:len(p.rpath)] = p.rpath
