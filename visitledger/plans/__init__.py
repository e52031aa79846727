"""Business rules implemented as DataFrame transformations, and the queries built from them."""
