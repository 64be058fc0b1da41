-- Raw quotes with their half-hour slot and their volume as an exact number.
SELECT *,
       date_trunc('hour', call_at) + CASE WHEN minute(call_at) < 15 THEN INTERVAL 0 MINUTE
                                          WHEN minute(call_at) < 45 THEN INTERVAL 30 MINUTE
                                          ELSE INTERVAL 60 MINUTE END AS slot,
       CASE WHEN regexp_full_match(total_vol, '[0-9]+(\.[0-9]+)?[KM]')
            THEN try_cast(total_vol[:-2] AS DECIMAL(24, 9))
                 * CASE right(total_vol, 1) WHEN 'K' THEN 1000 ELSE 1000000 END END AS volume
FROM raw_quotes
