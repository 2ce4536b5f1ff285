-- uses: delivered_orders, settled_customers, stg_order_payments
select
    ['month_state', 'month', 'state', 'total'][grouping(purchase_month, customer_state) + 1] as grain,
    purchase_month,
    customer_state,
    count(distinct order_id) as order_count,
    count(distinct customer_unique_id) as buyers,
    cast(coalesce(sum(payment_value), 0) as decimal(18, 2)) as revenue,
    revenue / order_count as avg_order_value
from (
    select
        order_id, customer_unique_id, payment_value,
        cast(date_trunc('month', ordered_at) as date) as purchase_month,
        coalesce(customer_state, 'unknown') as customer_state
    from delivered_orders
    left join settled_customers using (customer_id)
    left join stg_order_payments using (order_id)
    where ordered_at is not null
)
group by cube (purchase_month, customer_state)
having order_count > 0
