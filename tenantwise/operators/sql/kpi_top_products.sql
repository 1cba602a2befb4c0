, per AS (
    SELECT s.company_id, s.product_id, p.product_name, p.category,
           CAST(SUM(s.line_total) AS DECIMAL(18,2)) AS revenue, SUM(s.quantity) AS units_sold
    FROM sales s JOIN clean_products p ON p.company_id = s.company_id AND p.product_id = s.product_id
    WHERE s.status = 'completed'
    GROUP BY s.company_id, s.product_id, p.product_name, p.category
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY company_id ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank
    FROM per
)
SELECT company_id, rank, product_id, product_name, category, revenue, units_sold FROM ranked WHERE rank <= 10
