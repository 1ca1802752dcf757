"""Statistical models over the Gold table."""
