"""DataFrame transformations. They are lazy and never read or write storage."""
