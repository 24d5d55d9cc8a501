"""DataFrame operators of the shop analytics, grouped by subject."""
