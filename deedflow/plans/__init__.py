"""End-to-end jobs: each reads landed tables and returns or publishes a result."""
