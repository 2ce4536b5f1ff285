-- uses: rfm_values
with hundredths as (select metric, cast(value * 100 as bigint) as value from rfm_values),
ranges as (
    select
        metric,
        if(metric = 'frequency', 30, 50) as bins,
        min(value) - if(min(value) = max(value), 50, 0) as low,
        if(min(value) = max(value), 100, max(value) - min(value)) as span
    from hundredths
    group by metric
),
placed as (
    select metric, least((value - low) * bins // span, bins - 1) as bin_no, value
    from hundredths
    join ranges using (metric)
)
select
    metric,
    cast(bin_no as integer) as bin_no,
    (low + span * bin_no / bins) / 100 as lower_edge,
    (low + span * (bin_no + 1) / bins) / 100 as upper_edge,
    count(value) as customers
from (select *, unnest(range(bins)) as bin_no from ranges)
left join placed using (metric, bin_no)
group by all
