-- uses: past_kinds
SELECT
    customer_id,
    last(territory ORDER BY expected_day) AS territory,
    count(*) AS due,
    count(*) FILTER (kind = 'completed') AS completed,
    count(*) FILTER (kind = 'recent') AS recent,
    count(*) FILTER (kind = 'missed') AS missed,
    count(*) FILTER (kind = 'explained') AS explained,
    max(expected_day) FILTER (kind = 'missed') AS last_missed_day,
    array_to_string(list_reverse(list(kind ORDER BY expected_day DESC)[1:4]), ',') AS latest_kinds
FROM past_kinds
WHERE customer_id IS NOT NULL
GROUP BY customer_id
