SELECT t.company_id, CAST(COALESCE(SUM(b.line_total), 0) AS DECIMAL(18,2)) AS service_revenue
FROM tenants t LEFT JOIN clean_bookings b ON b.company_id = t.company_id AND b.status = 'completed'
WHERE t.company_id IS NOT NULL
GROUP BY t.company_id
