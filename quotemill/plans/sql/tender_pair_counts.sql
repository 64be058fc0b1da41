SELECT first_firm, second_firm, count(*) AS meetings,
       count(*) + (SELECT count(*) FROM {tender_edges} r
                   WHERE r.first_firm = t.second_firm AND r.second_firm = t.first_firm
                     AND r.first_firm <> r.second_firm) AS meetings_either_way,
       count(DISTINCT category) AS categories
FROM {tender_edges} t GROUP BY first_firm, second_firm
