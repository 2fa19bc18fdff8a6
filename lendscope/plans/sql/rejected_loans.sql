-- The rows of the loan table that a pass rejects.
-- uses: rejection_records
FROM loan SEMI JOIN rejection_records USING (loan_id)
