"""DataFrame transformations: the tracker's pipeline steps and their building blocks."""
