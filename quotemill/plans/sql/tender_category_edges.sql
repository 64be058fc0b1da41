SELECT tender_id, first_firm, second_firm, held_on, outcome,
       (SELECT count(DISTINCT category) FROM {tender_edges}) AS all_categories
FROM {tender_edges} WHERE category = 'B97'
