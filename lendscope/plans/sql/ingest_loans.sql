-- The loan table after its feed is loaded.
-- uses: accepted_loans
FROM loan UNION ALL FROM accepted_loans
