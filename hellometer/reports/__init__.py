"""DataFrame transformations that build the published tables."""
