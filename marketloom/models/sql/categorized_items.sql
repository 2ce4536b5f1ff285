-- uses: stg_order_items
select stg_order_items.*, coalesce(english, name, 'unknown') as category
from stg_order_items
left join (
    select product_id, min(product_category_name) as name from raw_products group by product_id
) using (product_id)
left join (
    select product_category_name as name, min(product_category_name_english) as english
    from raw_category_translation
    group by product_category_name
) using (name)
