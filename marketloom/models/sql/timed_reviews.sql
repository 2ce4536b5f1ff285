-- Raw reviews with their times; a time is real when printing it gives the text back.
select
    *,
    case when strftime(try_cast(review_creation_date as timestamp), '%Y-%m-%d %H:%M:%S') = review_creation_date
        then try_cast(review_creation_date as timestamp) end as created_at,
    case when strftime(try_cast(review_answer_timestamp as timestamp), '%Y-%m-%d %H:%M:%S') = review_answer_timestamp
        then try_cast(review_answer_timestamp as timestamp) end as answered_at
from raw_order_reviews
