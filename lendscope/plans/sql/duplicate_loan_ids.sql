-- The loan ids that occur on more than one supplied line.
SELECT
    loan_id,
    count(*) AS copies,
    count(DISTINCT content) AS variants,
    count(DISTINCT sender) AS senders,
    min(extract_row_id) AS first_row_id
FROM (SELECT *, to_json(struct_pack(*COLUMNS(* EXCLUDE (extract_row_id)))) AS content FROM dataset_extracts)
GROUP BY loan_id
HAVING count(*) > 1
