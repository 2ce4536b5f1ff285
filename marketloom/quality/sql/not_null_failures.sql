-- uses: stg_orders, stg_customers, stg_order_items, stg_order_payments, stg_order_reviews
select *
from (
    select 'stg_orders', 'order_id', order_id, customer_id, null, null
    from stg_orders where order_id is null
    union all select 'stg_orders', 'customer_id', order_id, customer_id, null, null
    from stg_orders where customer_id is null
    union all select 'stg_customers', 'customer_id', null, customer_id, customer_unique_id, null
    from stg_customers where customer_id is null
    union all select 'stg_customers', 'customer_unique_id', null, customer_id, customer_unique_id, null
    from stg_customers where customer_unique_id is null
    union all select 'stg_order_items', 'order_id', order_id, null, null, product_id
    from stg_order_items where order_id is null
    union all select 'stg_order_items', 'order_item_id', order_id, null, null, product_id
    from stg_order_items where order_item_id is null
    union all select 'stg_order_payments', 'order_id', order_id, null, null, null
    from stg_order_payments where order_id is null
    union all select 'stg_order_reviews', 'review_id', order_id, null, null, null
    from stg_order_reviews where review_id is null
) failures (model, column_name, order_id, customer_id, customer_unique_id, product_id)
