SELECT DISTINCT src, dst FROM firm_links WHERE src <> dst
