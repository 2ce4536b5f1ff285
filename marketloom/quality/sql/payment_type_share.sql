-- uses: stg_order_payments
select
    payment_type,
    count(*) as payments,
    count(*) / sum(count(*)) over () as share,
    cast(sum(payment_value) as decimal(18, 2)) as total_value,
    cast(row_number() over (order by count(*) desc, payment_type) as integer) as place
from stg_order_payments
where payment_type is not null
group by payment_type
