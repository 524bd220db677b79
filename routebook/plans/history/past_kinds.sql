-- Past worksheet rows with their kind, and that of the customer's next row.
-- uses: worksheet_backfill
SELECT *, CASE
    WHEN customer_id IS NOT NULL THEN lead(kind) OVER (PARTITION BY customer_id ORDER BY expected_day)
END AS next_kind
FROM (
    SELECT expected_day, customer_id, territory, region, CASE outcome
        WHEN 'Completed' THEN 'completed'
        WHEN 'Service Completed In Last 6 Days' THEN 'recent'
        WHEN 'Missed Stop' THEN 'missed'
        ELSE 'explained'
    END AS kind
    FROM worksheet_backfill
)
