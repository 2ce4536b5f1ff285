-- uses: stg_order_items, stg_order_payments
select
    order_id, billed, paid,
    cast(coalesce(paid, 0) - coalesce(billed, 0) as decimal(18, 2)) as difference,
    case
        when paid is null then 'no_payment'
        when billed is null then 'no_items'
        when difference > 0.01 then 'overpaid'
        when difference < -0.01 then 'underpaid'
    end as finding
from (
    select order_id, cast(sum(coalesce(price, 0) + coalesce(freight_value, 0)) as decimal(18, 2)) as billed
    from stg_order_items
    group by order_id
)
full join (
    select order_id, cast(sum(coalesce(payment_value, 0)) as decimal(18, 2)) as paid
    from stg_order_payments
    group by order_id
) using (order_id)
where order_id is not null and finding is not null
