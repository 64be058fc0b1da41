WITH shares AS (
    SELECT unnest([first_firm, second_firm]) AS firm_id,
           unnest(CASE split_part(outcome, '-', 1)
                  WHEN '1' THEN [1, 0] WHEN '1/2' THEN [0.5, 0.5] ELSE [0, 1] END) AS points
    FROM {tender_edges} WHERE outcome IS NOT NULL
)
SELECT firm_id, count(*) AS bids, sum(points)::DOUBLE AS score FROM shares GROUP BY firm_id
