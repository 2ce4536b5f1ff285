select distinct * from raw_category_translation as staged (product_category_name, category_name_english)
