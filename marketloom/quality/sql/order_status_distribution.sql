-- uses: stg_orders
select
    order_status,
    count(*) as order_rows,
    count(*) / sum(count(*)) over () as share,
    cast(row_number() over (order by count(*) desc, order_status) as integer) as place
from stg_orders
where order_status is not null
group by order_status
