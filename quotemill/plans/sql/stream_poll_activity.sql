SELECT slot AS aprx_datetime, count(*) AS quote_count, count(*) FILTER (price > 0) AS priced_quotes,
       min(call_at) AS first_call, max(call_at) AS last_call, max(loaded_at) AS last_loaded
FROM {parsed_quotes} GROUP BY slot
