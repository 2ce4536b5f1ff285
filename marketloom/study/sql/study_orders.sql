-- Delivered order rows with their customer rows and the full sum of their payments.
-- uses: stg_orders, stg_customers, stg_order_payments
select customer_unique_id, ordered_at, paid, max(ordered_at) over () + interval 24 hour as reference_time
from stg_orders
left join stg_customers using (customer_id)
left join (
    select order_id, sum(payment_value) as paid from stg_order_payments group by order_id
) using (order_id)
where order_status = 'delivered'
