SELECT CAST(COALESCE(SUM(line_total), 0) AS DECIMAL(18,2)) AS revenue FROM sales WHERE status = 'completed'
