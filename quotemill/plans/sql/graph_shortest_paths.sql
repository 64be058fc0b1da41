WITH RECURSIVE arcs AS {directed_links}, hub AS (
    SELECT src AS source_id FROM arcs GROUP BY src ORDER BY count(*) DESC, src LIMIT 1
), reached(firm_id, path) USING KEY (firm_id) AS (
    SELECT source_id, [source_id] FROM hub
    UNION ALL
    SELECT dst, list_append(arg_min(path, src), dst) FROM reached JOIN arcs ON src = firm_id
    WHERE dst NOT IN (SELECT firm_id FROM recurring.reached) GROUP BY dst
), targets AS (
    SELECT sector, source_id, min(firm_id) AS target_id FROM firms, hub
    WHERE sector IS NOT NULL GROUP BY ALL
)
SELECT targets.*, (len(path) - 1)::INT AS hops, path
FROM targets LEFT JOIN reached ON firm_id = target_id
