SELECT * FROM ${error_metrics(scored_hours)}
