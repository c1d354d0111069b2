"""DataFrame transformations for trip analytics. They only write temporary scratch data."""
