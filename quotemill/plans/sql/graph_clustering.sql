WITH edges AS {neighbours}, closed AS (
    SELECT a.src AS firm_id, count(*) AS n
    FROM edges a JOIN edges b ON a.src = b.src AND a.dst < b.dst
    JOIN edges c ON c.src = a.dst AND c.dst = b.dst
    GROUP BY a.src
)
SELECT firm_id, degree, coalesce(n, 0) AS triangles,
       if(degree < 2, 0, 2 * triangles / (degree * (degree - 1))) AS clustering
FROM {node_degrees} LEFT JOIN closed USING (firm_id)
