-- One row per delivered order, with each column's least value.
-- uses: stg_orders
select order_id, min(columns(* exclude (order_id)))
from stg_orders
where order_status = 'delivered' and order_id is not null
group by order_id
