-- uses: stop_worksheet
SELECT
    customer_id, territory, region, sale_made, net_cases, positive_sale,
    last_sale_ts, last_sale_cases, service_status, outcome
FROM stop_worksheet
