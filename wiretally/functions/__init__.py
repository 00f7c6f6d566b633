"""Column expressions: time arithmetic, addresses, Ethernet frames and alert messages."""
