WITH RECURSIVE offices AS (
    SELECT firm_id, sqrt((x - 0.5) * (x - 0.5) + (y - 0.5) * (y - 0.5)) AS centre_distance
    FROM firms WHERE x IS NOT NULL AND y IS NOT NULL
), edges AS (
    SELECT unnest([firm_a, firm_b]) AS src, unnest([firm_b, firm_a]) AS dst
    FROM {office_radius_pairs}
), reached(firm_id, hops) USING KEY (firm_id) AS (
    SELECT first(firm_id ORDER BY centre_distance, firm_id), 0 FROM offices
    UNION ALL
    SELECT DISTINCT dst, hops + 1 FROM reached JOIN edges ON src = firm_id
    WHERE dst NOT IN (SELECT firm_id FROM recurring.reached)
)
SELECT * FROM offices LEFT JOIN reached USING (firm_id)
