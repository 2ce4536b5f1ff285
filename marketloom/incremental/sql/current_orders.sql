-- The raw orders, with each winning update in place of its order's rows.
-- uses: winning_updates
select * from raw_orders anti join winning_updates using (order_id)
union all
select * exclude (update_id, changed_at, received_at) from winning_updates
