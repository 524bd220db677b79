-- uses: known_surveys, home_stops
WITH counted AS (
    SELECT h.region, m.cleaned AS reason, count(*) AS mentions, count(DISTINCT customer_id) AS customers
    FROM (
        SELECT DISTINCT customer_id, day, cleaned FROM known_surveys
        WHERE customer_id IS NOT NULL AND day IS NOT NULL AND cleaned IS NOT NULL
    ) m
    LEFT JOIN home_stops h USING (customer_id)
    GROUP BY ALL
)
SELECT
    region, reason,
    CAST(row_number() OVER (PARTITION BY region ORDER BY mentions DESC, reason) AS INTEGER) AS reason_rank,
    mentions, customers, mentions / sum(mentions) OVER (PARTITION BY region) AS share
FROM counted
QUALIFY reason_rank <= 10
