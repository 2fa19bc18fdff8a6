-- The sizes of the source tables and of the model dataset.
SELECT
    count(*) FILTER (source = 'customers') AS customers_count,
    count(*) FILTER (source = 'loan') AS loan_count,
    count(*) FILTER (source = 'repayments') AS repayment_count,
    count(*) FILTER (source = 'dataset') AS model_rows
FROM (
    SELECT 'customers' AS source FROM customers
    UNION ALL SELECT 'loan' FROM loan
    UNION ALL SELECT 'repayments' FROM repayments
    UNION ALL SELECT 'dataset' FROM loan JOIN customers USING (customer_id)
)
