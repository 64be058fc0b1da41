-- Each staged quote once for every period that it lies in, for both default as-of dates.
SELECT *
FROM {staged_quotes},
     (VALUES (DATE '2025-12-18'), (DATE '2025-12-30')) dates(as_of),
     unnest(['today', 'this_week', 'this_month', 'this_quarter', 'this_year']) periods(period)
WHERE CASE period
    WHEN 'today' THEN call_at::DATE = as_of
    WHEN 'this_week' THEN strftime(call_at, '%G-%V') = strftime(as_of, '%G-%V')
    WHEN 'this_month' THEN strftime(call_at, '%G-%m') = strftime(as_of, '%G-%m')
    WHEN 'this_quarter' THEN isoyear(call_at) = isoyear(as_of) AND quarter(call_at) = quarter(as_of)
    ELSE year(call_at) = year(as_of)
END
