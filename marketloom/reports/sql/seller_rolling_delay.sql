-- uses: delivered_orders
with deliveries as (
    select distinct seller_id, order_id, delivered_at::date as delivery_date, delivered_at > estimated_delivery_at as is_delayed
    from delivered_orders
    join raw_order_items using (order_id)
    where seller_id is not null and is_delayed is not null
)
select distinct
    seller_id,
    delivery_date,
    count(*) over (partition by seller_id, delivery_date) as day_orders,
    count(*) over recent as orders_30d,
    count(*) filter (is_delayed) over recent as delayed_30d,
    delayed_30d / orders_30d as delay_rate_30d
from deliveries
window recent as (
    partition by seller_id order by delivery_date range between interval 29 day preceding and current row
)
