-- The order mart over the rows that pass their tests.
with raw_orders as (
    select * from (select distinct * from raw_orders)
    qualify count(*) over (partition by order_id) = 1 and order_id is not null and customer_id is not null
),
raw_customers as (
    select * from (select distinct * from raw_customers)
    qualify count(*) over (partition by customer_id) = 1 and customer_id is not null and customer_unique_id is not null
),
raw_order_items as (select * from raw_order_items where order_id is not null and order_item_id is not null)
select * from ({mart_orders})
