SELECT src, dst, link_type, weight, if(weight > 0.5, 'strong', 'weak') AS band
FROM firm_links WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL
