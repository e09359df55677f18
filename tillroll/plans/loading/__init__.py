"""Load raw exports into warehouse tables."""
