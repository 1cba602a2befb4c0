SELECT company_id, channel, CAST(SUM(line_total) AS DECIMAL(18,2)) AS revenue, COUNT(*) AS orders
FROM ledger WHERE txn_date >= TIMESTAMP '2026-04-01 00:00:00'
GROUP BY company_id, channel
