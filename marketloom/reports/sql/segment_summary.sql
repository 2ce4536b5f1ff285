-- uses: mart_customer_segments
select
    segment,
    count(*) as customers,
    avg(monetary) as avg_monetary,
    cast(row_number() over (order by count(*) desc, segment) as integer) as place
from mart_customer_segments
group by segment
