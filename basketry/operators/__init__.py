"""DataFrame transformations and models, independent of storage locations."""
