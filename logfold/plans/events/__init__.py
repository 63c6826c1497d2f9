"""Conversion of a typed events table into keyed records."""
