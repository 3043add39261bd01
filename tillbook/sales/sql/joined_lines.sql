SELECT f.*, i.item_category
FROM ${dated_lines} f LEFT JOIN ${catalogue_categories} i ON f.item_key = i.item_key
