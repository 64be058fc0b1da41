SELECT firm_id, count(dst) AS out_degree,
       coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []) AS successors
FROM {node_degrees} LEFT JOIN {directed_links} ON src = firm_id
GROUP BY firm_id
