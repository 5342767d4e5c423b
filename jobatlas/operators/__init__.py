"""DataFrame transformations. They perform no writes other than checkpoints."""
