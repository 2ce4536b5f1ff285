-- uses: stg_sellers
select seller_id, min(zip_code) as seller_zip, min(state) as seller_state
from stg_sellers
group by seller_id
