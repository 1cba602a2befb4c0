SELECT company_id, expense_category, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount, COUNT(*) AS num_entries
FROM clean_expenses GROUP BY company_id, expense_category
