-- uses: stop_worksheet
SELECT
    customer_id, nullif(territory, '') AS territory, phase, day_of_week, stop_no,
    nullif(customer_name, '') AS customer_name, nullif(channel, '') AS channel, nullif(notes, '') AS notes,
    nullif(region, '') AS region, nullif(district, '') AS district,
    expected_day, invoice_on_expected_day, sale_made, net_cases, positive_sale,
    coalesce(strftime(last_sale_ts, '%Y-%m-%d %H:%M:%S'), 'No Sale Last 6 Days') AS last_sale_date,
    last_sale_cases, service_status, outcome
FROM stop_worksheet
