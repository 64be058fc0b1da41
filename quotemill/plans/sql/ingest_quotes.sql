SELECT * EXCLUDE (run_id) FROM {run_quotes}
