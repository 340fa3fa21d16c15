"""Table-level operators over parsed transactions."""
