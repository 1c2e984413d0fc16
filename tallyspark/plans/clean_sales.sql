-- The clean sales table in DuckDB SQL, over a view named order_export.
-- A chain of common table expressions ending in clean_sales; query checks
-- append their own SELECT (or further expressions) to it.
WITH normalized AS (
    SELECT
        order_id,
        CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
        customer_id, customer_segment, region, city,
        array_to_string(list_transform(
            regexp_extract_all(lower(regexp_replace(category,
                '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')),
                '[^\p{L}]*\p{L}*'),
            lambda w: regexp_extract(w, '^[^\p{L}]*') || upper(substr(regexp_extract(w, '\p{L}.*$'), 1, 1))
                 || substr(regexp_extract(w, '\p{L}.*$'), 2)), '') AS category,
        product_name, quantity, unit_price, discount_percent, gross_sales, discount_amount,
        net_sales, profit, payment_method, ship_mode, customer_rating, batch_id, exported_at
    FROM order_export
),
deduped AS (SELECT DISTINCT * FROM normalized),
ship_fill AS (
    SELECT ship_mode AS fill FROM deduped WHERE ship_mode IS NOT NULL
    GROUP BY ship_mode ORDER BY count(*) DESC, ship_mode LIMIT 1
),
price_medians AS (
    SELECT category, CAST(quantile_cont(CAST(unit_price AS DOUBLE), 0.5) AS DECIMAL(13,3)) AS med
    FROM deduped GROUP BY category
),
quartiles AS (
    SELECT CAST(quantile_cont(CAST(net_sales AS DOUBLE), 0.25) AS DECIMAL(18,5)) AS q1,
           CAST(quantile_cont(CAST(net_sales AS DOUBLE), 0.75) AS DECIMAL(18,5)) AS q3
    FROM deduped
),
fences AS (
    SELECT q1, q3, q3 - q1 AS iqr,
           CAST(q1 - 1.5 * (q3 - q1) AS DECIMAL(18,5)) AS lower_fence,
           CAST(q3 + 1.5 * (q3 - q1) AS DECIMAL(18,5)) AS upper_fence
    FROM quartiles
),
clean_sales AS (
    SELECT d.order_id, d.order_date, d.customer_id, d.customer_segment, d.region,
           coalesce(d.city, 'Unknown') AS city, d.category, d.product_name, d.quantity,
           coalesce(CAST(d.unit_price AS DECIMAL(13,3)), m.med) AS unit_price,
           coalesce(d.discount_percent, CAST(0 AS DECIMAL(5,2))) AS discount_percent,
           d.gross_sales, d.discount_amount, d.net_sales, d.profit, d.payment_method,
           coalesce(d.ship_mode, (SELECT fill FROM ship_fill)) AS ship_mode,
           coalesce(d.customer_rating, 0.0) AS customer_rating,
           d.batch_id, d.exported_at,
           CAST(d.customer_rating IS NOT NULL AS INTEGER) AS has_rating,
           CAST(CASE WHEN d.net_sales < f.lower_fence THEN f.lower_fence
                     WHEN d.net_sales > f.upper_fence THEN f.upper_fence
                     ELSE d.net_sales END AS DECIMAL(18,5)) AS net_sales_capped,
           strftime(d.order_date, '%Y-%m') AS order_month,
           CAST(year(d.order_date) AS INTEGER) AS order_year,
           dayname(d.order_date) AS order_weekday
    FROM deduped d
    LEFT JOIN price_medians m ON d.category = m.category
    CROSS JOIN fences f
)
