-- uses: rfm_values
select
    metric,
    count(value) as value_count,
    avg(value) as mean_value,
    stddev_samp(value) as std_value,
    min(value) as min_value,
    quantile_cont(value, 0.25) as p25,
    quantile_cont(value, 0.5) as p50,
    quantile_cont(value, 0.75) as p75,
    max(value) as max_value
from (values ('recency'), ('frequency'), ('monetary')) metrics (metric)
left join (select metric, cast(value as double) as value from rfm_values) using (metric)
group by metric
