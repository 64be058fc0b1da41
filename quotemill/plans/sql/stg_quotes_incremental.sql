-- A quote is staged by the first run that sees it, if it is newer than all that earlier runs saw.
WITH seen AS (
    SELECT *, (loaded_at >= '2025-07-01')::INT + (loaded_at >= '2025-12-17')::INT
              + (loaded_at >= '2025-12-19')::INT AS run
    FROM {staged_quotes}
)
SELECT * EXCLUDE (hundredths, millionths, loaded_at, run)
FROM seen
WHERE call_at > (SELECT coalesce(max(call_at), '-infinity') FROM seen e WHERE e.run < seen.run)
