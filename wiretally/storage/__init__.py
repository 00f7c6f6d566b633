"""File and table utilities for shared cluster storage."""
