SELECT hops, count(*) AS pairs, sum(hops * count(*)) OVER () / sum(count(*)) OVER () AS mean_hops
FROM {owner_distances} GROUP BY hops
