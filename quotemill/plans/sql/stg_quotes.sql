SELECT * EXCLUDE (hundredths, millionths, loaded_at) FROM {staged_quotes}
