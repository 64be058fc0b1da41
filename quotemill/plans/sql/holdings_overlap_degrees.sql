WITH held AS (SELECT DISTINCT fund_id, firm_id FROM holdings WHERE firm_id IS NOT NULL)
SELECT a.firm_id, count(DISTINCT fund_id) AS funds, count(DISTINCT b.firm_id) - 1 AS peers,
       count(*) - funds AS weighted_peers
FROM held a JOIN held b USING (fund_id) GROUP BY a.firm_id
