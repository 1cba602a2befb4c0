-- Cleaned tables, sales fact and ledger over the raw tables (DuckDB dialect).
WITH
clean_orders AS (
    SELECT order_id, company_id, customer_id,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                    THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}')
                    THEN try_strptime(order_date, '%Y-%m-%d') END AS order_date,
           COALESCE(CAST(total_amount AS DECIMAL(18,2)), 0) AS total_amount,
           COALESCE(CAST(discount_amount AS DECIMAL(18,2)), 0) AS discount_amount,
           channel,
           CASE WHEN status IN ('completed', 'pending', 'cancelled', 'returned') THEN status ELSE 'pending' END AS status
    FROM shop_orders
),
clean_items AS (
    SELECT order_item_id, order_id, product_id, abs(quantity) AS quantity,
           abs(CAST(unit_price AS DECIMAL(18,2))) AS unit_price,
           abs(CAST(cost_price AS DECIMAL(18,2))) AS cost_price,
           CAST(abs(quantity) * abs(CAST(unit_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS line_total
    FROM order_items
),
sales AS (
    SELECT i.*, o.company_id, o.customer_id, o.order_date, o.channel, o.status,
           CAST(i.line_total - i.quantity * i.cost_price AS DECIMAL(18,2)) AS gross_profit
    FROM clean_items i JOIN clean_orders o ON i.order_id = o.order_id
),
clean_bookings AS (
    SELECT booking_id, service_id, company_id, customer_id,
           CAST(CASE WHEN regexp_full_match(booking_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                     THEN try_strptime(left(booking_date, 10), '%Y-%m-%d') END AS DATE) AS booking_date,
           abs(COALESCE(sessions, 1)) AS sessions,
           CAST(abs(COALESCE(sessions, 1)) * abs(CAST(unit_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS line_total,
           CAST(gross_profit AS DECIMAL(18,2)) AS gross_profit, channel, status
    FROM service_bookings
),
ledger AS (
    SELECT company_id, 'sales' AS source, order_date AS txn_date, customer_id, channel, line_total, gross_profit
    FROM sales WHERE status = 'completed'
    UNION ALL
    SELECT company_id, 'services', CAST(booking_date AS TIMESTAMP), customer_id, channel, line_total, gross_profit
    FROM clean_bookings WHERE status = 'completed'
),
clean_expenses AS (
    SELECT expense_id, company_id,
           CAST(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                     THEN try_strptime(left(date, 10), '%Y-%m-%d') END AS DATE) AS date,
           expense_category, abs(CAST(amount AS DECIMAL(18,2))) AS amount
    FROM expenses
),
clean_products AS (
    SELECT product_id, company_id, product_name, category FROM products
),
tenants AS (
    SELECT company_id FROM customers UNION SELECT company_id FROM products
    UNION SELECT company_id FROM services UNION SELECT company_id FROM campaigns
    UNION SELECT company_id FROM shop_orders UNION SELECT company_id FROM service_bookings
    UNION SELECT company_id FROM cash_transactions UNION SELECT company_id FROM expenses
    UNION SELECT company_id FROM cash_balances
)
