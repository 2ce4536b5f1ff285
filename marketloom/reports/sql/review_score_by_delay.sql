-- uses: delivered_orders, scored_reviews
select
    case
        when delay < 0 then 'early'
        when delay = 0 then 'on_day'
        when delay between 1 and 3 then 'late_1_3'
        when delay between 4 and 7 then 'late_4_7'
        when delay >= 8 then 'late_8_plus'
        else 'unknown'
    end as delay_band,
    count(*) as review_count,
    count(distinct order_id) as order_count,
    avg(review_score) as avg_score,
    count(*) filter (review_score <= 2) / count(*) as low_share
from (select order_id, delivered_at::date - estimated_delivery_at::date as delay from delivered_orders)
join scored_reviews using (order_id)
group by all
