"""DataFrame transformations, parameterized by column names and group keys. None of them write tables."""
