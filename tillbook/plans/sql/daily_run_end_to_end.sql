SELECT * FROM ${stamped_summary} WHERE (SELECT min(value) FROM ${source_scores}) >= 90
