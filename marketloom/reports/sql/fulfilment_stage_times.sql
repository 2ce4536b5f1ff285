-- uses: delivered_orders
with durations (ordered_at, stage, duration) as (
    select ordered_at, 'approval', date_diff('microsecond', ordered_at, approved_at) / 3.6e9 from delivered_orders
    union all select ordered_at, 'handling', date_diff('microsecond', approved_at, shipped_at) / 3.6e9 from delivered_orders
    union all select ordered_at, 'transit', date_diff('microsecond', shipped_at, delivered_at) / 3.6e9 from delivered_orders
)
select
    cast(date_trunc('month', ordered_at) as date) as purchase_month,
    stage,
    count(*) filter (duration >= 0) as measured_orders,
    count(*) filter (duration is null or duration < 0) as skipped_orders,
    avg(duration) filter (duration >= 0) as avg_hours,
    quantile_cont(duration, 0.5) filter (duration >= 0) as median_hours,
    quantile_cont(duration, 0.9) filter (duration >= 0) as p90_hours
from durations
where ordered_at is not null
group by all
