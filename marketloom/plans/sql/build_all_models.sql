-- uses: stg_order_reviews, stg_products, stg_category_translation
-- uses: mart_customer_segments, mart_delivery_analysis
select model, stored_as, column_count, row_count, cast(control_total as decimal(18, 2)) as control_total
from (
    select 'stg_orders', 'view', 8, count(*), null from stg_orders
    union all select 'stg_customers', 'view', 5, count(*), null from stg_customers
    union all select 'stg_order_items', 'view', 7, count(*), sum(price) from stg_order_items
    union all select 'stg_order_payments', 'view', 5, count(*), sum(payment_value) from stg_order_payments
    union all select 'stg_order_reviews', 'view', 7, count(*), null from stg_order_reviews
    union all select 'stg_products', 'view', 9, count(*), null from stg_products
    union all select 'stg_sellers', 'view', 4, count(*), null from stg_sellers
    union all select 'stg_category_translation', 'view', 2, count(*), null from stg_category_translation
    union all select 'mart_orders', 'table', 18, count(*), sum(total_payment) from mart_orders
    union all select 'mart_rfm', 'table', 4, count(*), sum(monetary) from mart_rfm
    union all select 'mart_customer_segments', 'table', 5, count(*), sum(monetary) from mart_customer_segments
    union all select 'mart_delivery_analysis', 'table', 13, count(*), sum(delay_days) from mart_delivery_analysis
) models (model, stored_as, column_count, row_count, control_total)
