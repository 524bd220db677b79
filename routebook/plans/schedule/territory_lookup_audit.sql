WITH codes AS (
    SELECT *, translate(trim(territory, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose
    FROM (
        SELECT territory, NULL AS seq, NULL AS region FROM stops
        UNION ALL SELECT territory, seq, region FROM territories
    )
), counted AS (
    SELECT
        territory, loose, count(*) - count(seq) AS stop_rows, count(seq) AS lookup_rows,
        first(region ORDER BY seq NULLS LAST) AS first_region,
        count(DISTINCT [region]) FILTER (seq IS NOT NULL) AS regions
    FROM codes GROUP BY territory, loose
)
SELECT
    territory,
    CASE
        WHEN lookup_rows = 0 THEN 'unknown'
        WHEN regions > 1 THEN 'conflicting'
        WHEN first_region IS NULL THEN 'no_region'
        WHEN stop_rows = 0 THEN 'unused'
        ELSE 'ok'
    END AS status,
    stop_rows, lookup_rows, first_region AS region,
    (
        SELECT first(k.territory ORDER BY k.seq) FROM codes k
        WHERE k.seq IS NOT NULL AND k.loose = c.loose AND c.lookup_rows = 0
    ) AS suggestion
FROM counted c
