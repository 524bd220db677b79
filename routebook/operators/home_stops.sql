-- Each scheduled customer's first stop, with its region.
-- uses: first_territories
SELECT s.customer_id, s.territory, s.channel, t.region
FROM stops s
LEFT JOIN first_territories t ON t.territory IS NOT DISTINCT FROM s.territory
WHERE s.customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.customer_id ORDER BY s.seq) = 1
