-- uses: stg_orders
with order_dates as (
    select min(ordered_at)::date as bought, min(delivered_at)::date as arrived, min(estimated_delivery_at)::date as due
    from stg_orders
    where order_id is not null
    group by order_id
    having count(*) filter (order_status in ('canceled', 'unavailable')) = 0
        and bought is not null
        and (arrived is not null or count(*) filter (order_status = 'delivered') = 0)
),
calendar as (
    select cast(unnest(generate_series(min(bought), max(bought), interval 1 day)) as date) as backlog_date
    from order_dates
)
select
    backlog_date,
    count(*) filter (bought = backlog_date) as new_orders,
    count(*) filter (arrived is null or backlog_date < arrived) as open_orders,
    count(*) filter ((arrived is null or backlog_date < arrived) and backlog_date > due) as overdue_orders
from calendar
join order_dates on bought <= backlog_date
group by backlog_date
