, monthly AS (
    SELECT company_id, date_trunc('month', date) AS m, SUM(amount) AS total
    FROM clean_expenses WHERE date IS NOT NULL GROUP BY company_id, date_trunc('month', date)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY m DESC) AS r FROM monthly
)
SELECT company_id, AVG(CAST(total AS DOUBLE)) AS monthly_burn FROM ranked WHERE r <= 3 GROUP BY company_id
