"""Reports on the star schema: by period, store, product, customer and basket."""
