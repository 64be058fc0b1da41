SELECT src AS firm_id, count(*) AS degree,
       row_number() OVER (ORDER BY degree DESC, src) AS degree_rank
FROM {neighbours} GROUP BY src
