"""Statistical models of host traffic."""
