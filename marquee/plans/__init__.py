"""The catalog's queries, grouped by subject. Each takes a Catalog and returns a lazy DataFrame."""
