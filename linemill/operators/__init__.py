"""General-purpose DataFrame transformations, independent of any particular dataset."""
