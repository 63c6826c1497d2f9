"""Account balances aggregated from a log of JSON transactions."""
