WITH numbers AS (SELECT firm_id, row_number() OVER (ORDER BY firm_id) - 1 AS n FROM {node_degrees})
SELECT src AS firm_a, dst AS firm_b, a.n AS new_a, b.n AS new_b
FROM {neighbours} JOIN numbers a ON a.firm_id = src JOIN numbers b ON b.firm_id = dst
WHERE src < dst
