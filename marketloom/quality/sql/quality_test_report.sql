-- uses: not_null_failures, unique_failures
select model, column_name, test_name, count(failed) as failures, count(failed) = 0 as passed
from (
    values
        ('stg_orders', 'order_id', 'not_null'),
        ('stg_orders', 'order_id', 'unique'),
        ('stg_orders', 'customer_id', 'not_null'),
        ('stg_customers', 'customer_id', 'not_null'),
        ('stg_customers', 'customer_id', 'unique'),
        ('stg_customers', 'customer_unique_id', 'not_null'),
        ('stg_order_items', 'order_id', 'not_null'),
        ('stg_order_items', 'order_item_id', 'not_null'),
        ('stg_order_payments', 'order_id', 'not_null'),
        ('stg_order_reviews', 'review_id', 'not_null')
) tests (model, column_name, test_name)
left join (
    select model, column_name, 'not_null' as test_name, true as failed from not_null_failures
    union all
    select model, if(model = 'stg_orders', 'order_id', 'customer_id'), 'unique', true from unique_failures
) using (model, column_name, test_name)
group by all
