WITH runs AS (
    SELECT run_id, started_at,
           CASE WHEN started_at::TIME >= '16:30:00' THEN 'closed'
                WHEN listed IS NULL THEN 'no_list' ELSE 'loaded' END AS status,
           if(status = 'loaded', listed, 0) AS members, coalesce(quoted, 0) AS quotes_loaded
    FROM list_pages
    LEFT JOIN (SELECT run_id, count(*) AS listed FROM {constituents_from_html} GROUP BY ALL)
        USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) AS quoted FROM {run_quotes} GROUP BY ALL) USING (run_id)
)
SELECT *,
       status = 'loaded'
       AND row_number() OVER (PARTITION BY status, started_at::DATE ORDER BY started_at, run_id) = 1
       AND started_at::DATE > (SELECT coalesce(max(call_at)::DATE, '-infinity') FROM market_caps)
           AS caps_due
FROM runs
