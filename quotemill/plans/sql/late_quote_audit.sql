SELECT loaded_at::DATE AS load_date, count(*) AS quote_count,
       count(*) FILTER (call_at < mark) AS lost_older,
       count(*) FILTER (call_at = mark) AS lost_equal,
       max((epoch_us(mark) - epoch_us(call_at)) // 1000000) FILTER (call_at <= mark)
           AS max_behind_seconds
FROM {member_quotes} JOIN {load_marks} USING (loaded_at)
GROUP BY ALL
