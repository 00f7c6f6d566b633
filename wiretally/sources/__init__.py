"""Readers that parse each raw feed into typed rows."""
