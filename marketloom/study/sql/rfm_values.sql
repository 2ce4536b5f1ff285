-- One row per customer and metric.
-- uses: rfm_exploratory
select 'recency' as metric, cast(recency as decimal(24, 2)) as value from rfm_exploratory where recency is not null
union all select 'frequency', frequency from rfm_exploratory
union all select 'monetary', monetary from rfm_exploratory
