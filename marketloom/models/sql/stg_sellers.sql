select distinct * from raw_sellers as staged (seller_id, zip_code, city, state)
