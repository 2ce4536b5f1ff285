select *
from order_updates
where order_id is not null
qualify row_number() over (partition by order_id order by changed_at desc, update_id desc) = 1
