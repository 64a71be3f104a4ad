"""Generic DataFrame transformations, independent of the marketplace domain."""
