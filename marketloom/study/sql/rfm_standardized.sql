-- uses: rfm_exploratory
select
    customer_unique_id,
    coalesce((recency - avg(recency) over ()) / nullif(stddev_pop(recency) over (), 0), 0) as recency_z,
    coalesce((monetary - avg(monetary) over ()) / nullif(stddev_pop(monetary) over (), 0), 0) as monetary_z
from rfm_exploratory
where recency is not null
