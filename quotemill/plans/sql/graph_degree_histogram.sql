SELECT degree, count(*) AS nodes, n AS total_nodes, m AS total_edges,
       2 * m / (n * (n - 1)) AS density
FROM {node_degrees}, (SELECT count(DISTINCT src) AS n, count(*) // 2 AS m FROM {neighbours})
GROUP BY degree, n, m
