SELECT company_id, channel, CAST(SUM(line_total) AS DECIMAL(18,2)) AS total_revenue,
       COUNT(DISTINCT order_id) AS total_orders
FROM sales WHERE status = 'completed' GROUP BY company_id, channel
