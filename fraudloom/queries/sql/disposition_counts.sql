-- uses: record_dispositions
SELECT disposition, count(*) AS count FROM record_dispositions GROUP BY ALL ORDER BY 2 DESC, 1
