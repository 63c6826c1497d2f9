"""Customer records, the address changelog, and the joins between them."""
