-- Per load, the latest call time of all earlier loads.
SELECT loaded_at, max(max(call_at)) OVER (
           ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
FROM {member_quotes} GROUP BY loaded_at
