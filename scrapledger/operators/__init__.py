"""DataFrame-to-DataFrame transformations that do not write to tables."""
