SELECT * FROM {stg_quotes}
