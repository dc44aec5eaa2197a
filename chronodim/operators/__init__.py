"""Generic DataFrame transformations for any keys and columns. None writes to a dimension table."""
