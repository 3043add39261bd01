SELECT * FROM ${source_scores}
