-- uses: stg_order_items, stg_order_payments
select order_id, cast(columns(* exclude (order_id)) as decimal(18, 2))
from (
    select order_id, sum(payment_value) as full_payment, sum(distinct payment_value) as mart_payment
    from stg_order_payments
    group by order_id
)
full join (
    select
        order_id,
        sum(price) as full_price, sum(distinct price) as mart_price,
        sum(freight_value) as full_freight, sum(distinct freight_value) as mart_freight
    from stg_order_items
    group by order_id
) using (order_id)
where order_id is not null
    and (full_payment <> mart_payment or full_price <> mart_price or full_freight <> mart_freight)
