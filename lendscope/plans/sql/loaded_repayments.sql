-- The repayment table after its feed is loaded.
-- uses: ingest_repayments
FROM repayments UNION ALL FROM ingest_repayments
