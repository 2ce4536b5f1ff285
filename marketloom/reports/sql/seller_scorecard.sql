-- uses: stg_order_items, delivered_orders, scored_reviews
with sold as (select * from stg_order_items join delivered_orders using (order_id))
select *
from (
    select
        seller_id,
        count(*) as item_count,
        cast(coalesce(sum(price), 0) as decimal(18, 2)) as revenue,
        count(distinct order_id) as order_count,
        count(distinct order_id) filter (shipped_at > shipping_limit_date) as late_handovers,
        count(distinct order_id) filter (delivered_at > estimated_delivery_at) as delayed_orders
    from sold
    group by seller_id
)
join (
    select seller_id, count(review_score) as review_count, avg(review_score) as avg_score
    from (select distinct seller_id, order_id from sold)
    left join scored_reviews using (order_id)
    group by seller_id
) using (seller_id)
