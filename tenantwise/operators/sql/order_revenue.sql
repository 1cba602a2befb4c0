SELECT company_id,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(COALESCE(SUM(total_amount - discount_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(18,2)) AS revenue,
       AVG(CAST(total_amount - discount_amount AS DOUBLE)) FILTER (WHERE status = 'completed') AS avg_order_value
FROM clean_orders GROUP BY company_id
