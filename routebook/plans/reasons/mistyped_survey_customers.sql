-- uses: visit_log
WITH strays AS (
    SELECT v.seq, v.customer_id AS typed_id, CAST(v.survey_ts AS DATE) AS survey_day, s.territory
    FROM surveys v
    ANTI JOIN stops USING (customer_id)
    ANTI JOIN invoices USING (customer_id)
    LEFT JOIN survey_senders s ON s.survey_seq = v.seq
    WHERE v.customer_id IS NOT NULL
), paired AS (
    SELECT
        s.*, l.customer_id, CAST(typed_id AS VARCHAR) AS typed, CAST(l.customer_id AS VARCHAR) AS meant,
        least(typed_id, l.customer_id) >= 0
            AND (levenshtein(typed, meant) = 1 OR damerau_levenshtein(lpad(typed, 19, '0'), lpad(meant, 19, '0')) = 1)
            AS fits
    FROM strays s
    LEFT JOIN visit_log l ON l.territory = s.territory AND l.visit_day = s.survey_day AND NOT served AND NOT surveyed
)
SELECT
    seq, typed_id, survey_day, territory, count(customer_id) AS candidates,
    CASE count(*) FILTER (fits) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status,
    CASE count(*) FILTER (fits) WHEN 1 THEN min(customer_id) FILTER (fits) END AS meant_id
FROM paired
GROUP BY seq, typed_id, survey_day, territory
