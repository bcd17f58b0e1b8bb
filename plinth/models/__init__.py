"""ML pipeline stages."""
