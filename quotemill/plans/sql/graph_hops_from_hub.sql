WITH RECURSIVE edges AS {neighbours}, reached(firm_id, hops) USING KEY (firm_id) AS (
    SELECT firm_id, 0 FROM {node_degrees} WHERE degree_rank = 1
    UNION ALL
    SELECT DISTINCT dst, hops + 1 FROM reached JOIN edges ON src = firm_id
    WHERE dst NOT IN (SELECT firm_id FROM recurring.reached)
)
SELECT * FROM reached
