"""Jobs that maintain the user table and use it to enrich purchases."""
