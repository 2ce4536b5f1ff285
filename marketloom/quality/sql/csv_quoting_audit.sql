-- uses: inbox_records
select
    file_name,
    line_count,
    count(fields) as record_count,
    count(*) filter (contains(array_to_string(fields, ''), chr(10))) as multiline_records,
    count(*) filter (contains(array_to_string(fields, ''), '"')) as quote_records,
    count(*) filter (regexp_matches(array_to_string(fields, ''), '["\n]')) as at_risk_records
from (select file_name, count(*) as line_count from inbox_lines group by file_name)
left join inbox_records using (file_name)
where ends_with(file_name, '.csv')
group by all
