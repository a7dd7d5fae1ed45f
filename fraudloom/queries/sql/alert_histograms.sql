-- uses: alert_measures
SELECT measure,
       if(span = 0, 1, least(bins, 1 + bins * (hundredths - low) // span))::INT AS bin_number,
       (low * bins + (bin_number - 1) * span) / (100 * bins) AS bin_start,
       (low * bins + bin_number * span) / (100 * bins) AS bin_end,
       count(*) AS count
FROM (
    SELECT *, min(hundredths) OVER one_measure AS low, max(hundredths) OVER one_measure - low AS span
    FROM alert_measures
    WINDOW one_measure AS (PARTITION BY measure)
)
GROUP BY ALL
