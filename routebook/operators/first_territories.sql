-- Each territory's first lookup row.
SELECT territory, region, district
FROM territories
QUALIFY row_number() OVER (PARTITION BY territory ORDER BY seq) = 1
