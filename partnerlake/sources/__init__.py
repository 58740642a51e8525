"""Reading the raw feed and the side feeds, and writing tables."""
