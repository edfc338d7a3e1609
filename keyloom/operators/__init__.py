"""DataFrame transformations, independent of storage locations and checkpoints."""
