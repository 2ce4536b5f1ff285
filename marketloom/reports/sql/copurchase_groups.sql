-- uses: product_pairs
with recursive links (product_id, partner) as (
    select product_a, product_b from product_pairs
    union all
    select product_b, product_a from product_pairs
),
reached (product_id, origin) as (
    select product_id, product_id from links group by product_id having product_id < min(partner)
    union
    select partner, origin from reached join links using (product_id) where origin < partner
)
select product_id, group_id, count(*) over (partition by group_id) as group_size, link_count
from (select product_id, min(origin) as group_id from reached group by product_id)
join (select product_id, count(*) as link_count from links group by product_id) using (product_id)
