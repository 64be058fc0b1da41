-- A chain of owners longer than the number of edges can only come from a cycle.
WITH RECURSIVE arcs AS (
    SELECT DISTINCT src, dst FROM firm_links WHERE link_type = 'owns' AND src + dst IS NOT NULL
), chains(firm_id, length) AS (
    SELECT DISTINCT unnest([src, dst]), 0 FROM arcs
    UNION
    SELECT dst, length + 1 FROM chains JOIN arcs ON src = firm_id
    WHERE length <= (SELECT count(*) FROM arcs)
)
SELECT firm_id, (SELECT count(*) FROM arcs WHERE dst = firm_id) AS owners,
       CASE WHEN max(length) <= (SELECT count(*) FROM arcs) THEN max(length) END AS layer
FROM chains GROUP BY firm_id
