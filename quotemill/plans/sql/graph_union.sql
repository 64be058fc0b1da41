SELECT src, dst, CASE WHEN linked AND met THEN 'both' WHEN linked THEN 'links'
                      ELSE 'tenders' END AS origin
FROM (SELECT DISTINCT src, dst, true AS linked FROM firm_links)
FULL JOIN (SELECT DISTINCT first_firm AS src, second_firm AS dst, true AS met FROM tenders)
    USING (src, dst)
WHERE src IS NOT NULL AND dst IS NOT NULL
