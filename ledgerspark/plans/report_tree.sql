-- Lines of the thin-cap report trees (22, 27) without line 202, with the parent path, for DuckDB.
WITH lines AS (
    SELECT *, list_transform(list_filter(string_split(trim(Node), '/'), lambda x: x <> ''),
                             lambda x: CAST(x AS INTEGER)) AS path
    FROM tree_nodes
    WHERE ReportId IN (22, 27) AND Id NOT IN (202)
)
SELECT Id, ReportId, Node,
       CASE WHEN len(path) = 0 THEN NULL
            WHEN len(path) = 1 THEN '/'
            ELSE '/' || array_to_string(path[1:len(path) - 1], '/') || '/' END AS ParentNode,
       ReportNode, Description, IsNegative
FROM lines
