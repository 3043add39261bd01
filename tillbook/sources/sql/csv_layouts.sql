-- One letter per column: t for limited text, u for unlimited text, i for integer, f for float.
SELECT * FROM (VALUES
    ('fct_transactions', 'tttttitii'),
    ('dim_item', 'tttfttt'),
    ('dim_time', 'ttiititi'),
    ('dim_customer', 'ttuu'),
    ('dim_payment', 'ttt'),
    ('dim_store', 'tttt')
) layouts (table_name, kinds)
