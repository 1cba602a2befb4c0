SELECT t.company_id, CAST(COALESCE(SUM(l.gross_profit), 0) AS DECIMAL(18,2)) AS gross_profit
FROM tenants t LEFT JOIN ledger l ON l.company_id = t.company_id
WHERE t.company_id IS NOT NULL
GROUP BY t.company_id
