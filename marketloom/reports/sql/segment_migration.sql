-- uses: mart_orders
with bought as (
    select customer_unique_id, ordered_at, total_payment
    from mart_orders
    where order_status = 'delivered' and delivered_at is not null
        and customer_unique_id is not null and ordered_at is not null
),
snapshots as (
    select cast(unnest(generate_series(
        date_trunc('month', min(ordered_at)) + interval 1 month,
        date_trunc('month', max(ordered_at)) + interval 1 month,
        interval 1 month
    )) as date) as snapshot_date
    from bought
),
segments as (
    select
        snapshot_date,
        customer_unique_id,
        case
            when sum(total_payment) >= 500 then 'VIP Customers'
            when snapshot_date - max(ordered_at)::date <= 180 then 'Active Customers'
            when snapshot_date - max(ordered_at)::date <= 365 then 'At-Risk Customers'
            else 'Lost Customers'
        end as segment
    from snapshots
    join bought on ordered_at < snapshot_date
    group by snapshot_date, customer_unique_id
)
select snapshot_date, previous_segment, segment, count(*) as customers
from (
    select *, lag(segment) over (partition by customer_unique_id order by snapshot_date) as previous_segment
    from segments
)
group by all
