-- uses: home_stops, customer_last_sale, visit_log, known_surveys
WITH dormant AS (
    SELECT customer_id, territory, CAST(last_sale_ts AS DATE) AS last_sale_day
    FROM home_stops JOIN customer_last_sale USING (customer_id)
    WHERE last_sale_ts IS NULL OR last_sale_ts < '2024-01-01'
)
SELECT
    d.*,
    (
        SELECT count(*) FROM visit_log v
        WHERE v.customer_id = d.customer_id AND v.visit_day > coalesce(d.last_sale_day, DATE '-infinity')
    ) AS visits_since,
    (
        SELECT last(v.reason ORDER BY v.survey_ts, v.seq) FROM known_surveys v
        WHERE v.customer_id = d.customer_id AND v.reason IS NOT NULL AND v.survey_ts <= TIMESTAMP '2024-01-30 08:00:00'
    ) AS last_reason
FROM dormant d
