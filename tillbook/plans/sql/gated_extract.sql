SELECT table_name, metric, value, passed,
       CASE WHEN run_passed THEN row_count ELSE 0 END AS staged_rows
FROM ${gate_verdict} v JOIN ${source_row_counts} c USING (table_name)
