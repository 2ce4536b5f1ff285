-- The records of the archived files, each with its list of unquoted fields.
with numbered as (
    select
        *,
        coalesce(sum(length(line_text) - length(replace(line_text, '"', ''))) over (
            partition by file_name order by line_no rows between unbounded preceding and 1 preceding
        ), 0) % 2 = 0 as starts_record
    from inbox_lines
    where line_no > 1
),
grouped as (
    select *, count(*) filter (starts_record) over (partition by file_name order by line_no) as record_no
    from numbered
),
texts as (
    select file_name, regexp_replace(string_agg(line_text, chr(10) order by line_no), '\r$', '') as record
    from grouped
    group by file_name, record_no
)
select
    file_name,
    [
        nullif(if(field like '"%', replace(field[2:-2], '""', '"'), field), '')
        for field in regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] as fields
from texts
where record <> ''
