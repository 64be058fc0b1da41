WITH RECURSIVE edges AS (
    SELECT src, dst FROM {neighbours} UNION SELECT src, src FROM {neighbours}
), labels(step, firm_id, label) AS (
    SELECT DISTINCT 0, src, src FROM edges
    UNION ALL
    SELECT step + 1, dst, first(label ORDER BY votes DESC, label)
    FROM (SELECT step, dst, label, count(*) AS votes FROM labels JOIN edges ON src = firm_id
          WHERE step < 10 GROUP BY ALL)
    GROUP BY step, dst
)
SELECT firm_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM labels WHERE step = 10
