-- Surveys with missing markers as null, their date, and their reason in cleaned form.
-- uses: missing_markers
SELECT
    seq, customer_id, survey_ts, received_ts, known AS reason,
    CAST(survey_ts AS DATE) AS day,
    nullif(lower(trim(regexp_replace(known, '[ \t\r\n]+', ' ', 'g'), ' ')), '') AS cleaned
FROM (SELECT *, CASE WHEN reason NOT IN (SELECT marker FROM missing_markers) THEN reason END AS known FROM surveys)
