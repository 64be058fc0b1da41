SELECT a.firm_id AS hub, b.firm_id FROM {node_degrees} a, {node_degrees} b
WHERE a.degree_rank <= 3 AND a.firm_id <> b.firm_id
EXCEPT SELECT src, dst FROM {neighbours}
