"""Derived tables and storage layouts optimized for frequent queries."""
