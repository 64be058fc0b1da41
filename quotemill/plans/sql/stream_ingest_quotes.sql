SELECT * FROM {ingest_quotes}
