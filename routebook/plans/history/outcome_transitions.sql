-- uses: past_kinds
SELECT
    region, kind AS from_kind, next_kind AS to_kind,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY region, kind) AS share
FROM past_kinds
WHERE next_kind IS NOT NULL
GROUP BY region, kind, next_kind
