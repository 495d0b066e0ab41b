"""DataFrame -> DataFrame transformations over registry data."""
