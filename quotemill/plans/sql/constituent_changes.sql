WITH members AS (
    SELECT DISTINCT ON (run_id, ticker_symbol) * FROM {constituents_from_html} ORDER BY row_no
), steps AS (
    SELECT url, run_id,
           lag(run_id) OVER (PARTITION BY url ORDER BY started_at, run_id) AS previous_run_id
    FROM list_pages WHERE run_id IN (SELECT run_id FROM members)
    QUALIFY previous_run_id IS NOT NULL
), listed AS (
    SELECT DISTINCT s.*, ticker_symbol
    FROM steps s JOIN members m ON m.run_id IN (s.run_id, s.previous_run_id)
)
SELECT l.*, CASE WHEN a.run_id IS NULL THEN 'added' WHEN b.run_id IS NULL THEN 'removed'
                 ELSE 'changed' END AS change,
       a.stock_name AS old_name, b.stock_name AS new_name
FROM listed l
LEFT JOIN members a ON a.run_id = l.previous_run_id AND a.ticker_symbol = l.ticker_symbol
LEFT JOIN members b ON b.run_id = l.run_id AND b.ticker_symbol = l.ticker_symbol
WHERE [a.stock_name, a.sector, a.industry, a.hq_location]
      IS DISTINCT FROM [b.stock_name, b.sector, b.industry, b.hq_location]
