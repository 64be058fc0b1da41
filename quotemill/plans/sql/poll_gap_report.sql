WITH days AS (
    SELECT ticker_symbol, slot::DATE AS slot_date, count(*) AS quote_count,
           count(*) FILTER (slot::TIME NOT BETWEEN '09:30:00' AND '16:00:00') AS off_schedule,
           coalesce(list(slot) FILTER (price IS NOT NULL), []) AS seen
    FROM {parsed_quotes} WHERE isodow(slot) <= 5 GROUP BY ALL
), gaps AS (
    SELECT *, [strftime(due, '%H:%M')
               FOR due IN generate_series(
                   slot_date + TIME '09:30:00', slot_date + TIME '16:00:00', INTERVAL 30 MINUTE)
               IF NOT list_contains(seen, due)] AS missing_slots
    FROM days
)
SELECT ticker_symbol, slot_date, quote_count, off_schedule,
       (14 - len(missing_slots))::INT AS slots_seen, missing_slots
FROM gaps
