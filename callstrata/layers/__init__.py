"""DataFrame transformations that define each layer. Persistence is handled by ``plans``."""
