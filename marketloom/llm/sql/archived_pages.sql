-- The record of each page: equal payloads of 1000 bytes or more revisit the largest page id.
with payloads as (
    select page_id, coalesce(html, '') as payload, strlen(coalesce(html, '')) as payload_bytes
    from pages
),
originals as (
    select *, max(page_id) filter (payload_bytes >= 1000) over (partition by payload) as original
    from payloads
)
select
    page_id,
    payload_bytes,
    sha1(payload) as payload_digest,
    case when page_id <> original then 'revisit' else 'response' end as record_type,
    case when page_id <> original then original end as refers_to
from originals
