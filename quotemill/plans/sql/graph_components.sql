WITH RECURSIVE edges AS {neighbours}, nodes AS (
    SELECT firm_id FROM {graph_degrees}
), reach(firm_id, least_id) AS (
    SELECT firm_id, firm_id FROM nodes
    UNION SELECT dst, least_id FROM reach JOIN edges ON src = firm_id WHERE least_id < dst
), labels AS (
    SELECT firm_id, min(least_id) AS label, count(*) OVER (PARTITION BY min(least_id)) AS size
    FROM reach GROUP BY firm_id
)
SELECT firm_id, label AS component_id, size AS component_size,
       label = (SELECT first(label ORDER BY size DESC, label) FROM labels) AS in_largest
FROM labels
