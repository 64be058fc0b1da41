SELECT a.firm_id AS firm_a, b.firm_id AS firm_b, count(DISTINCT fund_id) AS shared_funds
FROM holdings a JOIN holdings b USING (fund_id) WHERE a.firm_id < b.firm_id GROUP BY ALL
