select distinct *
from raw_products as staged (
    product_id, category_name, name_length, description_length, photos_qty,
    weight_g, length_cm, height_cm, width_cm
)
