-- uses: categorized_items, delivered_orders
with monthly as (
    select
        category,
        cast(date_trunc('month', ordered_at) as date) as purchase_month,
        count(*) as item_count,
        count(distinct order_id) as order_count,
        cast(coalesce(sum(price), 0) as decimal(18, 2)) as revenue,
        cast(coalesce(sum(freight_value), 0) as decimal(18, 2)) as freight
    from categorized_items
    join delivered_orders using (order_id)
    where ordered_at is not null
    group by all
)
select monthly.*, cast(monthly.revenue - earlier.revenue as decimal(18, 2)) as revenue_change
from monthly
left join monthly earlier
    on earlier.category = monthly.category and earlier.purchase_month + interval 1 month = monthly.purchase_month
