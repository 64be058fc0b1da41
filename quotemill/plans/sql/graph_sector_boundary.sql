SELECT a.sector, dst AS firm_id, count(*) AS inside_neighbours
FROM {neighbours} JOIN firms a ON a.firm_id = src LEFT JOIN firms b ON b.firm_id = dst
WHERE a.sector IS NOT NULL AND a.sector IS DISTINCT FROM b.sector
GROUP BY a.sector, dst
