SELECT * FROM tenders WHERE first_firm IS NOT NULL AND second_firm IS NOT NULL
