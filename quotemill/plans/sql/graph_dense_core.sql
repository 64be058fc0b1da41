WITH RECURSIVE nodes AS (
    SELECT firm_id, degree FROM {node_degrees} WHERE degree >= 10
), edges AS (
    SELECT src, dst FROM {neighbours}
    WHERE src IN (SELECT firm_id FROM nodes) AND dst IN (SELECT firm_id FROM nodes)
), reach(firm_id, least_id) AS (
    SELECT firm_id, firm_id FROM nodes
    UNION SELECT dst, least_id FROM reach JOIN edges ON src = firm_id WHERE least_id < dst
), labels AS (
    SELECT firm_id, min(least_id) AS label, count(*) OVER (PARTITION BY min(least_id)) AS size
    FROM reach GROUP BY firm_id
)
SELECT firm_id, degree AS full_degree,
       (SELECT count(*) FROM edges WHERE src = firm_id) AS core_degree
FROM nodes JOIN labels USING (firm_id)
WHERE label = (SELECT first(label ORDER BY size DESC, label) FROM labels)
