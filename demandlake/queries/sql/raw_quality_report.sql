SELECT * FROM ${quality_report(delivered_readings)}
