-- uses: run_summary
SELECT * FROM run_summary
