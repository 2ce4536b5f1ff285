-- uses: timed_reviews
select
    review_id, order_id, review_score,
    case
        when coalesce(review_score, '') = '' then 'missing_score'
        when regexp_matches(review_score, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') then 'date_in_score'
        when review_score not in ('1', '2', '3', '4', '5') then 'bad_score'
        when review_creation_date is not null and created_at is null then 'bad_time'
        when review_answer_timestamp is not null and answered_at is null then 'bad_time'
    end as reason
from (select distinct * from timed_reviews)
where reason is not null
