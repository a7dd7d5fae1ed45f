-- uses: alert_amounts
SELECT * FROM {{alert_histograms with alert_measures = alert_amounts}}
