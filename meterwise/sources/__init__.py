"""Reading stored tables and landed payloads."""
