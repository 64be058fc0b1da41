WITH RECURSIVE edges AS (
    SELECT DISTINCT unnest([l.src, l.dst]) AS src, unnest([l.dst, l.src]) AS dst
    FROM firm_links l WHERE link_type = 'owns' AND l.src <> l.dst
), reached(firm_id, other, hops) USING KEY (firm_id, other) AS (
    SELECT DISTINCT src, src, 0 FROM edges
    UNION ALL
    SELECT DISTINCT r.firm_id, dst, r.hops + 1 FROM reached r JOIN edges ON src = r.other
    ANTI JOIN recurring.reached known ON known.firm_id = r.firm_id AND known.other = dst
)
SELECT * FROM reached
