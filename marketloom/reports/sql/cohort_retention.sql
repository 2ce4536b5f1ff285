-- uses: purchases
with activity as (
    select
        customer_unique_id,
        ordered_at,
        cast(date_trunc('month', min(ordered_at) over (partition by customer_unique_id)) as date) as cohort_month
    from purchases
),
grid as (
    select
        cohort_month,
        count(distinct customer_unique_id) as cohort_size,
        unnest(generate_series(date_diff('month', cohort_month, (select max(ordered_at) from purchases)))) as months_since
    from activity
    group by cohort_month
)
select
    cohort_month,
    cast(months_since as integer) as months_since,
    cohort_size,
    count(distinct customer_unique_id) as active_customers,
    active_customers / cohort_size as retention
from grid
left join (
    select *, date_diff('month', cohort_month, ordered_at) as months_since from activity
) using (cohort_month, months_since)
group by cohort_month, months_since, cohort_size
