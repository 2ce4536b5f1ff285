-- uses: stg_orders, study_orders
select
    (select count(*) from stg_orders) as order_rows,
    (select min(ordered_at) from stg_orders) as first_purchase,
    (select max(ordered_at) from stg_orders) as last_purchase,
    (select count(*) from stg_orders where order_status = 'delivered') as delivered_rows,
    max(reference_time) as reference_time,
    count(*) as joined_rows,
    count(*) - count(customer_unique_id) as missing_customer,
    count(*) - count(paid) as missing_payment,
    count(paid) as paid_rows
from study_orders
