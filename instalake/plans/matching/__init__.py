"""Entity resolution: identify offer titles that refer to the same phone."""
