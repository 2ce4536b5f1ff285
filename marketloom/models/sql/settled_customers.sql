-- uses: stg_customers
select customer_id, min(customer_unique_id) as customer_unique_id, min(zip_code) as customer_zip, min(state) as customer_state
from stg_customers
group by customer_id
