"""DataFrame transformations. Column names are parameters that default to the accident schema."""
