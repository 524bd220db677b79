-- uses: known_invoices
WITH calls AS (
    SELECT DISTINCT territory, customer_id, phase, day_of_week FROM stops
    WHERE territory IS NOT NULL AND customer_id IS NOT NULL AND phase BETWEEN 1 AND 4 AND day_of_week BETWEEN 2 AND 6
), volumes AS (
    SELECT customer_id, CAST(greatest(sum(exact), 0) AS DOUBLE) AS volume
    FROM known_invoices WHERE day BETWEEN '2024-01-01' AND '2024-01-28' GROUP BY ALL
), shares AS (
    SELECT calls.*, coalesce(volume, 0) / count(*) OVER (PARTITION BY customer_id) AS share
    FROM calls LEFT JOIN volumes USING (customer_id)
), grid AS (
    SELECT territory, CAST(p AS INTEGER) AS phase, CAST(d AS INTEGER) AS day_of_week
    FROM (SELECT DISTINCT territory FROM calls), range(1, 5) phases (p), range(2, 7) days (d)
)
SELECT
    territory, phase, day_of_week, count(share) AS calls, coalesce(sum(share), 0) AS planned_cases,
    count(share) / avg(count(share)) OVER (PARTITION BY territory) AS load_index
FROM grid LEFT JOIN shares USING (territory, phase, day_of_week)
GROUP BY territory, phase, day_of_week
