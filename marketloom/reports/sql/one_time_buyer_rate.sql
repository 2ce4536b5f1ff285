-- uses: mart_rfm
select
    count(*) as customers,
    count(*) filter (frequency = 1) as one_time_buyers,
    one_time_buyers / nullif(customers, 0) as one_time_rate
from mart_rfm
