WITH RECURSIVE nodes AS (FROM firms), arcs AS (
    SELECT DISTINCT src, dst,
           list_has_all([a.feed_status, b.feed_status], ['supported', 'unsupported']) AS is_cut
    FROM firm_links JOIN firms a ON a.firm_id = src JOIN firms b ON b.firm_id = dst
), edges AS (
    SELECT src, dst FROM arcs WHERE NOT is_cut UNION SELECT dst, src FROM arcs WHERE NOT is_cut
), reach(firm_id, least_id) AS (
    SELECT firm_id, firm_id FROM nodes
    UNION SELECT dst, least_id FROM reach JOIN edges ON src = firm_id WHERE least_id < dst
), labels AS (
    SELECT firm_id, min(least_id) AS label, count(*) OVER (PARTITION BY min(least_id)) AS size
    FROM reach GROUP BY firm_id
)
SELECT firm_id, feed_status, label AS piece_id, size AS piece_size,
       (SELECT count(*) FROM arcs WHERE is_cut AND firm_id IN (src, dst)) AS cut_edges
FROM nodes JOIN labels USING (firm_id)
