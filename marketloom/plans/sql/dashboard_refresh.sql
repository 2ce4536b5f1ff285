-- uses: segment_summary, payment_type_share, one_time_buyer_rate, mart_delivery_analysis
select 'segments' as panel, segment as label, customers as tally, avg_monetary as measure from segment_summary
union all select 'payments', payment_type, payments, share from payment_type_share
union all select 'one_time_buyers', 'all', one_time_buyers, one_time_rate from one_time_buyer_rate
union all
select
    'delays',
    customer_state,
    count(distinct order_id) filter (is_delayed),
    count(distinct order_id) filter (is_delayed) / nullif(count(distinct order_id), 0)
from mart_delivery_analysis
group by customer_state
