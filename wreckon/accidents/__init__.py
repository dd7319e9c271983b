"""DataFrame transformations for accident data, from raw lines to severity tables."""
