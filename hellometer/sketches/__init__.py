"""Approximate aggregations using mergeable sketches, for queries whose exact result needs a large shuffle."""
