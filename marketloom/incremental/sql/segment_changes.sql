-- uses: mart_customer_segments, current_orders
select
    customer_unique_id,
    case when earlier.segment is null then 'added' when later.segment is null then 'removed' else 'moved' end as change_kind,
    earlier.segment as old_segment,
    later.segment as new_segment,
    later.recency,
    later.monetary
from mart_customer_segments earlier
full join (
    with raw_orders as (select * from current_orders) select * from ({mart_customer_segments})
) later using (customer_unique_id)
where customer_unique_id is not null and earlier.segment is distinct from later.segment
