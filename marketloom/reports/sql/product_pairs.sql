with contents as (
    select *, count(*) over (partition by product_id) as baskets
    from (select distinct order_id, product_id from raw_order_items)
    where order_id is not null and product_id is not null
)
select
    a.product_id as product_a,
    b.product_id as product_b,
    count(*) as pair_orders,
    a.baskets as orders_a,
    b.baskets as orders_b,
    count(*) * (select count(distinct order_id) from contents) / (a.baskets * b.baskets) as lift
from contents a
join contents b on a.order_id = b.order_id and a.product_id < b.product_id
group by a.product_id, b.product_id, a.baskets, b.baskets
having count(*) >= 2
