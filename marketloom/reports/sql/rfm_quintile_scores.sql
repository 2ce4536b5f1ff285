-- uses: mart_rfm
select
    *,
    cast(1 + 5 * (rank() over (order by recency desc) - 1) // count(*) over () as integer) as r_score,
    cast(1 + 5 * (rank() over (order by frequency) - 1) // count(*) over () as integer) as f_score,
    cast(1 + 5 * (rank() over (order by monetary) - 1) // count(*) over () as integer) as m_score
from mart_rfm
where customer_unique_id is not null and recency is not null and monetary is not null
