-- uses: known_invoices, invoice_ledger_merge
SELECT
    customer_id, day AS sale_day,
    count(*) FILTER (superseded) AS superseded_rows,
    CAST(sum(exact) AS DOUBLE) AS reported_cases,
    CAST(coalesce(sum(exact) FILTER (NOT superseded), 0) AS DOUBLE) AS current_cases,
    CAST(sum(exact) FILTER (superseded) AS DOUBLE) AS overstated_cases
FROM (
    SELECT *, invoice_no IS NOT NULL AND seq NOT IN (SELECT seq FROM invoice_ledger_merge) AS superseded
    FROM known_invoices
)
WHERE customer_id IS NOT NULL AND day IS NOT NULL
GROUP BY customer_id, day
HAVING superseded_rows > 0
