WITH links AS (
    SELECT src, dst, coalesce(weight, 1) AS w FROM firm_links WHERE src + dst IS NOT NULL
), nodes AS (
    SELECT firm_id FROM firms UNION SELECT src FROM links UNION SELECT dst FROM links
)
SELECT firm_id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree,
       coalesce(i.w, 0) + coalesce(o.w, 0) AS weighted_degree,
       CASE WHEN i.n IS NULL AND o.n IS NULL THEN 'isolated' WHEN i.n IS NULL THEN 'source'
            WHEN o.n IS NULL THEN 'sink' ELSE 'inner' END AS role
FROM nodes
LEFT JOIN (SELECT dst, count(*) AS n, sum(w) AS w FROM links GROUP BY dst) i ON dst = firm_id
LEFT JOIN (SELECT src, count(*) AS n, sum(w) AS w FROM links GROUP BY src) o ON src = firm_id
