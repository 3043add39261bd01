SELECT * FROM ${schema_scores} UNION ALL SELECT * FROM ${row_rule_scores}
