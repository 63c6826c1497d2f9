"""Restart-safe execution of the operators on streams.

Simple aggregations use Spark's state store. Steps that it cannot express, or that would send all
records for a hot key to one task, run the batch operators on each micro-batch and keep their state
in stored tables.
"""
