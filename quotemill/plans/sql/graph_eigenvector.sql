WITH RECURSIVE edges AS (
    SELECT src, dst FROM {neighbours} UNION SELECT src, src FROM {neighbours}
), scores(step, firm_id, score) AS (
    SELECT DISTINCT 0, src, 1::DOUBLE FROM edges
    UNION ALL
    SELECT step + 1, dst, sum(score) FROM scores JOIN edges ON src = firm_id
    WHERE step < 20 GROUP BY step, dst
)
SELECT firm_id, score / sqrt(sum(score * score) OVER ()) AS centrality FROM scores WHERE step = 20
