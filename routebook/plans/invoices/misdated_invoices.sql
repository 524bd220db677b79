-- uses: known_invoices
WITH suspect AS (
    SELECT
        *, CAST(received_ts AS DATE) AS arrival,
        day IN ('1899-12-30', '1900-01-01', '1970-01-01', '2000-01-01', '2099-12-31', '9999-12-31') AS filled_in,
        [CAST(day + to_years(CAST(year(received_ts) - year(day) + n AS INTEGER)) AS DATE) FOR n IN [0, -1, 1]] AS years
    FROM known_invoices
    WHERE CAST(received_ts AS DATE) - day NOT BETWEEN -14 AND 60
), corrected AS (
    SELECT *, [d FOR d IN years IF NOT filled_in AND arrival - d BETWEEN -14 AND 60][1] AS meant FROM suspect
)
SELECT
    seq, customer_id, invoice_no, invoice_ts, received_ts,
    CASE WHEN filled_in THEN 'placeholder' WHEN meant IS NULL THEN 'unexplained' ELSE 'wrong_year' END AS cause,
    coalesce(meant, arrival) AS suggested_day,
    is_sale AND invoice_ts > TIMESTAMP '2024-01-30 08:00:00' AS hides_misses
FROM corrected
