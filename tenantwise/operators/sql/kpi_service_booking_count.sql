SELECT t.company_id, COUNT(b.booking_id) AS total_bookings
FROM tenants t LEFT JOIN service_bookings b ON b.company_id = t.company_id AND b.status = 'completed'
WHERE t.company_id IS NOT NULL
GROUP BY t.company_id
