-- uses: stg_orders, stg_customers
select customer_unique_id, order_id, min(ordered_at) as ordered_at
from stg_orders
join stg_customers using (customer_id)
where order_status = 'delivered' and ordered_at is not null
    and customer_unique_id is not null and order_id is not null
group by all
