-- uses: record_dispositions
SELECT transaction_id, disposition FROM record_dispositions
