select table_name, copies, count(*) as distinct_rows, count(*) * (copies - 1) as surplus_rows
from (
    select 'raw_orders', count(*) from raw_orders r group by r
    union all select 'raw_customers', count(*) from raw_customers r group by r
    union all select 'raw_order_items', count(*) from raw_order_items r group by r
    union all select 'raw_order_payments', count(*) from raw_order_payments r group by r
    union all select 'raw_order_reviews', count(*) from raw_order_reviews r group by r
    union all select 'raw_products', count(*) from raw_products r group by r
    union all select 'raw_sellers', count(*) from raw_sellers r group by r
    union all select 'raw_geolocation', count(*) from raw_geolocation r group by r
    union all select 'raw_category_translation', count(*) from raw_category_translation r group by r
) repeats (table_name, copies)
group by table_name, copies
