SELECT * FROM ${upserted_mart}
