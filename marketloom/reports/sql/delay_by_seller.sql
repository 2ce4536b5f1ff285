-- uses: mart_delivery_analysis
select
    seller_id,
    seller_state,
    count(*) as order_count,
    count(*) filter (is_delayed) as delayed_orders,
    delayed_orders / order_count as delay_rate,
    avg(delay_days) filter (is_delayed) as avg_delay_days
from (
    select seller_id, seller_state, order_id, bool_or(is_delayed) as is_delayed, max(delay_days) as delay_days
    from mart_delivery_analysis
    where seller_id is not null
    group by all
)
group by seller_id, seller_state
