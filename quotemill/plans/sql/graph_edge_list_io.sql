WITH lines AS (
    SELECT regexp_extract_all(split_part(line_text, '#', 1), '[^ \t:\r\n]+') AS f FROM link_lines
)
SELECT DISTINCT least(f[1], f[2]) AS node_a, greatest(f[1], f[2]) AS node_b
FROM lines WHERE len(f) >= 2
