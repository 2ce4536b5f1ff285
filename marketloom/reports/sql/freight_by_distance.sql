-- uses: stg_order_items, delivered_orders, settled_customers, settled_sellers, zip_centres
select
    cast(floor(km / 250) * 250 as integer) as band_km,
    count(*) as item_count,
    avg(km) as avg_km,
    avg(freight_value) as avg_freight,
    count(*) filter (delivered_at > estimated_delivery_at) as delayed_items
from (
    select
        freight_value, delivered_at, estimated_delivery_at,
        2 * 6371 * asin(sqrt(
            sin(radians(there.lat - here.lat) / 2) ** 2
            + cos(radians(here.lat)) * cos(radians(there.lat)) * sin(radians(there.lng - here.lng) / 2) ** 2
        )) as km
    from stg_order_items
    join delivered_orders using (order_id)
    left join settled_customers using (customer_id)
    left join settled_sellers using (seller_id)
    left join zip_centres here on here.zip_code = repeat('0', 5 - length(seller_zip)) || seller_zip
    left join zip_centres there on there.zip_code = repeat('0', 5 - length(customer_zip)) || customer_zip
)
group by all
