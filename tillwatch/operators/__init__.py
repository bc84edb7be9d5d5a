"""DataFrame transformations. Exact monetary values are kept as decimals."""
