"""Order-aware building blocks expressed with DataFrame operations."""
