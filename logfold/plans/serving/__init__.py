"""Continuously updated tables that other sessions can query by name."""
