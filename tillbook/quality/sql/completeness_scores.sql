SELECT * FROM ${row_rule_scores} WHERE contains(metric, '_null_')
