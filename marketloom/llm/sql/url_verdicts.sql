-- Each page with the longest rule that fits its host and path.
with rules(verdict, host, path) as (
    values
        ('allow', 'com', '/'),
        ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'),
        ('block', 'net', '/fr/')
),
parsed as (
    select
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select p.page_id, p.host, p.path, best.rule, coalesce(best.verdict, 'allow') as verdict
from parsed p
left join lateral (
    select r.host || r.path as rule, r.verdict
    from rules r
    where ends_with('.' || p.host, '.' || r.host) and starts_with(p.path, r.path)
    order by length(r.host || r.path) desc
    limit 1
) best on true
