-- uses: purchases
select
    customer_unique_id,
    order_id,
    cast(row_number() over history as integer) as purchase_no,
    ordered_at,
    lag(order_id) over history as previous_order_id,
    cast(date_diff('day', lag(ordered_at) over history, ordered_at) as integer) as gap_days,
    cast(date_diff('day', min(ordered_at) over history, ordered_at) as integer) as days_since_first
from purchases
window history as (partition by customer_unique_id order by ordered_at, order_id)
qualify purchase_no > 1
