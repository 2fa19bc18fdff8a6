-- Scored loans by their stored band and their band under the current bundle.
-- uses: model_dataset, score_portfolio
SELECT
    s.risk_band AS stored_band,
    coalesce(p.risk_band, 'Rejected') AS current_band,
    count(*) AS loans,
    count(*) / sum(count(*)) OVER (PARTITION BY s.risk_band) AS share,
    coalesce(sum(loan_amount), 0)::DECIMAL(30, 2) AS total_amount
FROM model_score s JOIN model_dataset USING (loan_id) LEFT JOIN score_portfolio p USING (loan_id)
GROUP BY s.risk_band, p.risk_band
