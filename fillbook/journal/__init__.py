"""Journal entries and the database pages and properties that store them."""
