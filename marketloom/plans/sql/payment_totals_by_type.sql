select
    payment_type,
    count(*) as row_count,
    count(distinct order_id) as order_count,
    cast(sum(payment_value) as decimal(18, 2)) as total_value
from raw_order_payments
group by payment_type
