WITH marked AS (
    SELECT
        *,
        coalesce(phase BETWEEN 1 AND 4 AND day_of_week BETWEEN 1 AND 7, false) AS valid,
        row_number() OVER (PARTITION BY customer_id, phase, day_of_week ORDER BY seq) AS place,
        first_value(territory) OVER (PARTITION BY customer_id ORDER BY territory IS NULL, seq) AS first_territory
    FROM stops
), checks AS (
    SELECT seq, customer_id, territory, unnest([
        CASE WHEN customer_id IS NULL THEN 'no_customer' END,
        CASE WHEN territory IS NULL THEN 'no_territory' END,
        CASE WHEN NOT valid THEN 'bad_slot' END,
        CASE WHEN valid AND day_of_week IN (1, 7) THEN 'weekend_slot' END,
        CASE WHEN valid AND customer_id IS NOT NULL AND place > 1 THEN 'repeated_slot' END,
        CASE WHEN customer_id IS NOT NULL AND territory <> first_territory THEN 'other_territory' END
    ]) AS finding
    FROM marked
)
SELECT seq, finding, customer_id, territory FROM checks WHERE finding IS NOT NULL
