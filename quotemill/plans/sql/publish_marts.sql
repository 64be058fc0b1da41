SELECT * EXCLUDE (as_of) FROM {all_marts} WHERE as_of = '2025-12-30'
