WITH edges AS {neighbours}, best AS (
    SELECT firm_id AS hub FROM {node_degrees} WHERE degree_rank = 1
), ego AS (
    SELECT hub FROM best UNION SELECT dst FROM edges JOIN best ON src = hub
)
SELECT hub, src AS firm_a, dst AS firm_b FROM edges, best
WHERE src < dst AND src IN (FROM ego) AND dst IN (FROM ego)
