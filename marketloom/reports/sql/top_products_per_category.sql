-- uses: categorized_items, delivered_orders
select
    category,
    cast(row_number() over (partition by category order by coalesce(sum(price), 0) desc, product_id) as integer) as place,
    product_id,
    count(*) as item_count,
    cast(coalesce(sum(price), 0) as decimal(18, 2)) as revenue
from categorized_items
join delivered_orders using (order_id)
where product_id is not null
group by category, product_id
qualify place <= 10
