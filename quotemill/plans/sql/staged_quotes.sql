-- Staged quotes. Besides the stored columns they carry the load time and, for exact means, the
-- index in hundredths and the volume in millionths.
WITH paired AS (
    SELECT q.*, c.market_cap, string_split(hq_location, ', ') AS pieces,
           (price::DECIMAL(24, 6) * 1000000)::HUGEINT * c.market_cap::HUGEINT AS top,
           (SELECT nullif(sum(market_cap::HUGEINT), 0) * 10000 FROM market_caps) AS bottom,
           pieces[2] IN (
           'Alabama', 'Alaska', 'Arizona', 'Arkansas', 'California', 'Colorado', 'Connecticut',
           'Delaware', 'Florida', 'Georgia', 'Hawaii', 'Idaho', 'Illinois', 'Indiana', 'Iowa',
           'Kansas', 'Kentucky', 'Louisiana', 'Maine', 'Maryland', 'Massachusetts', 'Michigan',
           'Minnesota', 'Mississippi', 'Missouri', 'Montana', 'Nebraska', 'Nevada',
           'New Hampshire', 'New Jersey', 'New Mexico', 'New York', 'North Carolina',
           'North Dakota', 'Ohio', 'Oklahoma', 'Oregon', 'Pennsylvania', 'Rhode Island',
           'South Carolina', 'South Dakota', 'Tennessee', 'Texas', 'Utah', 'Vermont',
           'Virginia', 'Washington', 'West Virginia', 'Wisconsin', 'Wyoming', 'American Samoa',
           'Guam', 'Puerto Rico', 'Virgin Islands', 'District ', 'of Columbia'
           ) AS in_usa
    FROM {parsed_quotes} q JOIN market_caps c USING (ticker_symbol)
)
SELECT call_at, slot AS aprx_datetime, year(call_at)::INT AS call_at_year,
       quarter(call_at)::INT AS call_at_quarter, monthname(call_at) AS call_at_month,
       strftime(call_at, '%U')::INT AS call_at_week, dayname(call_at) AS call_at_weekday,
       ticker_symbol, stock_name, sector, industry, pieces[1] AS hq_city,
       CASE WHEN in_usa THEN pieces[2] END AS hq_state,
       CASE WHEN in_usa THEN 'United States of America' ELSE pieces[2] END AS hq_country,
       volume::VARCHAR::DOUBLE AS total_volume, price, change_point, change_percentage, market_cap,
       sign(top) * sign(bottom) * ((2 * abs(top) + abs(bottom)) // (2 * abs(bottom))) AS hundredths,
       hundredths / 100 AS stock_index, (volume * 1000000)::HUGEINT AS millionths, loaded_at
FROM paired
