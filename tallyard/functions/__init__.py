"""Column expressions: parsing, text matching, numeric helpers, distances and HTML selectors."""
