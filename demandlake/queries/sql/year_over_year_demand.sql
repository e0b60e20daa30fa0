WITH monthly AS ${monthly_demand}
SELECT
    this.area_id, this.month, this.average_demand_mw, this.peak_demand_mw,
    earlier.average_demand_mw AS prior_average_mw,
    earlier.peak_demand_mw AS prior_peak_mw,
    100 * (this.average_demand_mw - prior_average_mw) / nullif(prior_average_mw, 0)
        AS average_change_percent,
    100 * (this.peak_demand_mw - prior_peak_mw) / nullif(prior_peak_mw, 0) AS peak_change_percent
FROM monthly AS this
LEFT JOIN monthly AS earlier
    ON earlier.area_id = this.area_id
    AND strptime(earlier.month, '%Y-%m') + INTERVAL 12 MONTH = strptime(this.month, '%Y-%m')
