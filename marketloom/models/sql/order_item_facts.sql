-- uses: categorized_items, stg_orders, settled_customers, settled_sellers
select
    order_id, order_item_id, product_id, seller_id, price, freight_value, order_status, ordered_at,
    cast(date_trunc('month', ordered_at) as date) as purchase_month,
    customer_unique_id, customer_state, seller_state, category
from categorized_items
left join (
    select order_id, min(columns(* exclude (order_id))) from stg_orders group by order_id
) using (order_id)
left join settled_customers using (customer_id)
left join settled_sellers using (seller_id)
