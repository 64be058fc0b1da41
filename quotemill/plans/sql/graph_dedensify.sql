WITH arcs AS {directed_links}, fans AS (
    SELECT src, list(dst ORDER BY dst) AS targets FROM arcs
    WHERE dst IN (SELECT dst FROM arcs GROUP BY dst HAVING count(*) > 2) GROUP BY src
), members AS (
    SELECT *, min(src) OVER same AS compressor, count(*) OVER same AS size FROM fans
    WINDOW same AS (PARTITION BY targets)
    QUALIFY size * len(targets) > size + len(targets)
)
SELECT 'direct' AS kind, * FROM (FROM arcs EXCEPT SELECT src, unnest(targets) FROM members)
UNION SELECT 'to_compressor', src, compressor FROM members
UNION SELECT 'from_compressor', compressor, unnest(targets) FROM members
