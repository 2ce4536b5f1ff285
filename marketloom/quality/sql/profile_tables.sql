with declared (table_name, names, types) as (
    select 'raw_orders', list(column_name), list(column_type) from (describe raw_orders)
    union all select 'raw_customers', list(column_name), list(column_type) from (describe raw_customers)
    union all select 'raw_order_items', list(column_name), list(column_type) from (describe raw_order_items)
    union all select 'raw_order_payments', list(column_name), list(column_type) from (describe raw_order_payments)
),
table_rows as (
    select 'raw_orders' as table_name, to_json(r) as fields from raw_orders r
    union all select 'raw_customers', to_json(r) from raw_customers r
    union all select 'raw_order_items', to_json(r) from raw_order_items r
    union all select 'raw_order_payments', to_json(r) from raw_order_payments r
)
select
    table_name,
    column_name,
    cast(list_position(names, column_name) as integer) as column_no,
    case column_type
        when 'VARCHAR' then 'string'
        when 'INTEGER' then 'int'
        when 'TIMESTAMP' then 'timestamp_ntz'
        else lower(column_type)
    end as data_type,
    cast(len(names) as integer) as column_count,
    count(fields) as row_count,
    count(fields) - count(fields ->> column_name) as null_count
from (select *, unnest(names) as column_name, unnest(types) as column_type from declared)
left join table_rows using (table_name)
group by all
