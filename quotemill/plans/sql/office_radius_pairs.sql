SELECT a.firm_id AS firm_a, b.firm_id AS firm_b,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
FROM firms a JOIN firms b ON a.firm_id < b.firm_id WHERE distance <= 0.125
