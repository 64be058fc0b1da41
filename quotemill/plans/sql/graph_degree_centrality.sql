SELECT firm_id, degree, degree / (count(*) OVER () - 1) AS centrality,
       count(*) OVER () - 1 - degree AS complement_degree, degree_rank
FROM {node_degrees}
