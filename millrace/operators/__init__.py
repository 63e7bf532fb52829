"""DataFrame-to-DataFrame transformations that persist only intermediate results."""
