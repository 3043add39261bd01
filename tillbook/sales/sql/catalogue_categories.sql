SELECT item_key, ${cleaned_label} AS item_category, "desc" FROM dim_item
