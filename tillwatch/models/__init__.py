"""Statistical models of store and product sales."""
