SELECT *, value >= 90 AS passed, min(value) OVER () >= 90 AS run_passed FROM ${source_scores}
