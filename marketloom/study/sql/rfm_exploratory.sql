-- uses: study_orders
select
    customer_unique_id,
    cast(date_sub('day', max(ordered_at), max(reference_time)) as integer) as recency,
    count(*) as frequency,
    cast(sum(paid) as decimal(18, 2)) as monetary
from study_orders
where paid is not null and customer_unique_id is not null
group by customer_unique_id
