"""DataFrame transformations that work on any keyed daily panel."""
