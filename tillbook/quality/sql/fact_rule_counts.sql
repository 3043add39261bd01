-- Aggregate over facts: a list of each row rule with the number of rows that meet it.
[
    {'rule': 'null_customer_key', 'good_rows': count(customer_key)},
    {'rule': 'null_item_key', 'good_rows': count(item_key)},
    {'rule': 'null_time_key', 'good_rows': count(time_key)},
    {'rule': 'null_quantity', 'good_rows': count(quantity)},
    {'rule': 'null_unit_price', 'good_rows': count(unit_price)},
    {'rule': 'null_total_price', 'good_rows': count(total_price)},
    {'rule': 'negative_quantity', 'good_rows': count(*) FILTER (quantity > 0)},
    {'rule': 'negative_unit_price', 'good_rows': count(*) FILTER (unit_price > 0)},
    {'rule': 'negative_total_price', 'good_rows': count(*) FILTER (total_price > 0)}
]
