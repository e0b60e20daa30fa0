SELECT * FROM ${daily_demand(reports_to_silver)}
