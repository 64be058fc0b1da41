WITH nodes AS (
    SELECT firm_id, min(other) AS group_id, max(hops) AS eccentricity, count(*) - 1 AS r,
           sum(hops) AS s
    FROM {owner_distances} GROUP BY firm_id
)
SELECT firm_id, group_id, eccentricity, min(eccentricity) OVER same AS radius,
       max(eccentricity) OVER same AS diameter, eccentricity = radius AS in_centre,
       eccentricity = diameter AS in_periphery, (r / s) * (r / (count(*) OVER () - 1)) AS closeness
FROM nodes WINDOW same AS (PARTITION BY group_id)
