"""DataFrame transformations and model-fitting functions."""
