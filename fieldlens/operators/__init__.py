"""Generic DataFrame transformations. They take column names and are not tied to any specific table."""
