WITH updates(table_name, last_updated) AS (
    SELECT 'raw_quotes', max(loaded_at) FROM raw_quotes
    UNION ALL SELECT 'market_caps', max(call_at) FROM market_caps
    UNION ALL SELECT 'quote_replies', max(called_at) FROM quote_replies
    UNION ALL SELECT 'cap_replies', max(called_at) FROM cap_replies
), limits(max_age, in_days, length) AS (
    VALUES ('1d', true, INTERVAL 1 DAY), ('5D', true, INTERVAL 5 DAY),
           ('8h', false, INTERVAL 8 HOUR), ('400M', false, INTERVAL 400 MINUTE),
           ('45s', false, INTERVAL 45 SECOND), ('2w', NULL, NULL)
)
SELECT table_name, checked_at, max_age, last_updated,
       CASE WHEN in_days THEN coalesce(checked_at < last_updated::DATE + length, false)
            WHEN NOT in_days THEN coalesce(checked_at < last_updated + length, false)
       END AS is_fresh
FROM updates, limits,
     (VALUES (TIMESTAMP '2026-01-07 17:00:00'), (TIMESTAMP '2026-02-01 09:00:00')) t(checked_at)
