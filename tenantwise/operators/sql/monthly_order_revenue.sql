SELECT company_id, strftime(order_date, '%Y-%m') AS month, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS revenue
FROM clean_orders WHERE status = 'completed' GROUP BY company_id, strftime(order_date, '%Y-%m')
