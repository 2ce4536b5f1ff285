-- uses: mart_delivery_analysis
select
    customer_state,
    count(distinct order_id) as order_count,
    count(distinct order_id) filter (is_delayed) as delayed_orders,
    delayed_orders / order_count as delay_rate,
    cast(row_number() over (order by delayed_orders desc, customer_state nulls last) as integer) as place
from mart_delivery_analysis
where order_id is not null
group by customer_state
