WITH RECURSIVE members AS (
    SELECT DISTINCT territory, customer_id FROM stops WHERE territory IS NOT NULL
), links AS (
    SELECT a.territory, b.territory AS other, customer_id
    FROM members a JOIN members b USING (customer_id) WHERE a.territory <> b.territory
), reach AS (
    SELECT DISTINCT territory, territory AS reached FROM members
    UNION
    SELECT r.territory, l.other FROM reach r JOIN links l ON l.territory = r.reached
)
SELECT
    territory, min(reached) AS group_id, count(*) AS group_size,
    (SELECT count(DISTINCT customer_id) FROM links l WHERE l.territory = r.territory) AS shared_customers
FROM reach r
GROUP BY territory
