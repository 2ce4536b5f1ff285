-- uses: stg_order_reviews
select distinct review_id, order_id, review_score from stg_order_reviews
