SELECT * REPLACE (demand_mw - baseline_demand_mw AS error) FROM ${compared_forecast_errors}
