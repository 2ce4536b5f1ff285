with foreign_keys (child_table, column_name, parent_table) as (
    values
        ('raw_orders', 'customer_id', 'raw_customers'),
        ('raw_order_items', 'order_id', 'raw_orders'),
        ('raw_order_items', 'product_id', 'raw_products'),
        ('raw_order_items', 'seller_id', 'raw_sellers'),
        ('raw_order_payments', 'order_id', 'raw_orders'),
        ('raw_order_reviews', 'order_id', 'raw_orders'),
        ('raw_products', 'product_category_name', 'raw_category_translation')
),
items as (select distinct * from raw_order_items),
links (child, column_name, key, found) as (
    select 'raw_orders', 'customer_id', customer_id, customer_id in (select customer_id from raw_customers)
    from (select distinct * from raw_orders)
    union all select 'raw_order_items', 'order_id', order_id, order_id in (select order_id from raw_orders)
    from items
    union all select 'raw_order_items', 'product_id', product_id, product_id in (select product_id from raw_products)
    from items
    union all select 'raw_order_items', 'seller_id', seller_id, seller_id in (select seller_id from raw_sellers)
    from items
    union all select 'raw_order_payments', 'order_id', order_id, order_id in (select order_id from raw_orders)
    from (select distinct * from raw_order_payments)
    union all select 'raw_order_reviews', 'order_id', order_id, order_id in (select order_id from raw_orders)
    from (select distinct * from raw_order_reviews)
    union all select 'raw_products', 'product_category_name', product_category_name,
        product_category_name in (select product_category_name from raw_category_translation)
    from (select distinct * from raw_products)
)
select
    foreign_keys.*,
    count(child) as child_rows,
    count(child) - count(key) as null_rows,
    count(key) filter (found is not true) as orphan_rows,
    count(distinct key) filter (found is not true) as orphan_values
from foreign_keys
left join links on child = child_table and links.column_name = foreign_keys.column_name
group by all
