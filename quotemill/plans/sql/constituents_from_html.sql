-- SQL has no entity decoder, so this knows only the entities that list pages commonly use.
WITH tables AS (
    SELECT run_id, regexp_extract(
        regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
        '(?s)<(?i:table)[^>]* (?i:class)=["'']wikitable sortable["''].*?</(?i:table)>') AS markup
    FROM list_pages
), numbered AS (
    SELECT run_id, unnest(found) AS markup, (generate_subscripts(found, 1) - 1)::INT AS row_no
    FROM (SELECT run_id, regexp_extract_all(markup, '(?is)<tr\b.*?</tr>') AS found FROM tables)
), texts AS (
    SELECT run_id, row_no, [
        regexp_replace(cell, '<[^>]*>', '', 'g')
            .replace('&#91;', '[').replace('&#93;', ']').replace('&quot;', '"')
            .replace('&#x27;', '''').replace('&nbsp;', chr(160)).replace('&#233;', chr(233))
            .replace('&eacute;', chr(233)).replace('&lt;', '<').replace('&gt;', '>')
            .replace('&amp;', '&').regexp_replace('^([^\n]+)\n+$', '\1')
        FOR cell IN regexp_extract_all(markup, '(?is)<td\b.*?</td>')] AS cells
    FROM numbered WHERE row_no > 0
)
SELECT run_id, row_no, cells[1] AS ticker_symbol, cells[2] AS stock_name, cells[3] AS sector,
       cells[4] AS industry, cells[5] AS hq_location
FROM texts WHERE len(cells) >= 5
