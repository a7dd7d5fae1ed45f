-- uses: stage_transactions
SELECT * FROM stage_transactions
