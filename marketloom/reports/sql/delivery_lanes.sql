-- uses: mart_delivery_analysis
select
    seller_state,
    customer_state,
    count(*) as order_count,
    count(*) filter (is_delayed) as delayed_orders,
    delayed_orders / order_count as delay_rate,
    avg(duration) as avg_days,
    quantile_cont(duration, 0.5) as median_days,
    quantile_cont(duration, 0.9) as p90_days
from (
    select seller_state, customer_state, order_id, bool_or(is_delayed) as is_delayed, max(actual_delivery_days) as duration
    from mart_delivery_analysis
    where order_id is not null
    group by all
)
group by seller_state, customer_state
