WITH landed AS (
    SELECT
        'invoice' AS source, CAST(invoice_ts AS DATE) AS stored_day, seq, customer_id,
        CAST(CASE WHEN isfinite(total_cases) THEN total_cases ELSE 0 END AS DECIMAL(18, 6)) AS exact
    FROM invoices
    UNION ALL
    SELECT 'survey', CAST(survey_ts AS DATE), seq, customer_id, NULL FROM surveys
)
SELECT
    source, stored_day, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
    min(seq) AS first_seq, max(seq) AS last_seq, CAST(sum(exact) AS DOUBLE) AS cases
FROM landed
GROUP BY ALL
