with staged_values as (
    select 'stg_orders' as model, order_id as id_value, to_json(staged) as fields
    from (select distinct * from raw_orders) staged
    union all
    select 'stg_customers', customer_id, to_json(staged)
    from (select distinct * from raw_customers) staged
),
per_column as (
    select
        model, id_value, name, list_position(json_keys(fields), name) as column_no,
        count(*) as row_count, count(distinct [fields ->> name]) as different_values
    from (select *, unnest(json_keys(fields)) as name from staged_values)
    where id_value is not null
    group by all
)
select model, id_value, row_count, string_agg(name, ',' order by column_no) as differing_columns
from per_column
where different_values > 1
group by all
