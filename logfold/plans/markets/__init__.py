"""Jobs that maintain the market lookup table and use it to enrich orders."""
