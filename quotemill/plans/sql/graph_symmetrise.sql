WITH given AS (SELECT DISTINCT src, dst FROM firm_links WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT src, dst, src = dst AS self_loop, false AS added FROM given
UNION ALL
SELECT *, false, true FROM (SELECT dst, src FROM given EXCEPT SELECT src, dst FROM given)
