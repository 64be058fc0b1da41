WITH nodes AS {node_degrees}
SELECT firm_id AS row_id, firm_id AS col_id, degree AS laplacian, 1::DOUBLE AS normalised FROM nodes
UNION ALL
SELECT src, dst, -1, -1 / sqrt(a.degree * b.degree)
FROM {neighbours} JOIN nodes a ON a.firm_id = src JOIN nodes b ON b.firm_id = dst
