-- uses: stg_orders
select order_id, fault, max(seconds) as worst_seconds
from (
    select order_id, 'approved_before_purchase', date_sub('second', approved_at, ordered_at)
    from stg_orders where approved_at < ordered_at
    union all select order_id, 'shipped_before_approval', date_sub('second', shipped_at, approved_at)
    from stg_orders where shipped_at < approved_at
    union all select order_id, 'delivered_before_shipping', date_sub('second', delivered_at, shipped_at)
    from stg_orders where delivered_at < shipped_at
    union all select order_id, 'missing_purchase_time', null
    from stg_orders where ordered_at is null
    union all select order_id, 'missing_delivery_time', null
    from stg_orders where order_status = 'delivered' and delivered_at is null
) faults (order_id, fault, seconds)
where order_id is not null
group by all
