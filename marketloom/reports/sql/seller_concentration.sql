-- uses: stg_order_items, delivered_orders
select
    seller_id,
    revenue,
    row_number() over ranking as place,
    cast(sum(revenue) over ranking as decimal(18, 2)) as running_revenue,
    running_revenue / nullif(sum(revenue) over (), 0) as running_share
from (
    select seller_id, cast(coalesce(sum(price), 0) as decimal(18, 2)) as revenue
    from stg_order_items
    join delivered_orders using (order_id)
    where seller_id is not null
    group by seller_id
)
window ranking as (order by revenue desc, seller_id)
