WITH blocks AS (
    SELECT sector, count(*) AS nodes FROM firms JOIN {node_degrees} USING (firm_id) GROUP BY sector
), linked AS (
    SELECT a.sector AS first, b.sector AS second, count(*) AS n
    FROM {neighbours} JOIN firms a ON a.firm_id = src JOIN firms b ON b.firm_id = dst
    WHERE a.sector < b.sector OR src < dst
    GROUP BY ALL
)
SELECT a.sector AS sector_a, b.sector AS sector_b, a.nodes AS nodes_a, b.nodes AS nodes_b,
       coalesce(n, 0) AS edges
FROM blocks a JOIN blocks b ON a.sector <= b.sector
LEFT JOIN linked l ON l.first = a.sector AND l.second = b.sector
WHERE a.sector = b.sector OR n > 0
