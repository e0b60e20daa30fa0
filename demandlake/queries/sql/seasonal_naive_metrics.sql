SELECT * RENAME (scored_hours AS test_rows) FROM ${error_metrics(naive_test_errors)}
