SELECT hq_country, hq_state, count(DISTINCT ticker_symbol) AS tickers,
       count(DISTINCT hq_city) AS cities, count(*) AS quote_count, avg(total_volume) AS avg_volume
FROM {staged_quotes} GROUP BY ALL
