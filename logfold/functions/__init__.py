"""Column functions for text, JSON, timestamps, numbers and binary data.

All of them run in the JVM, and none depends on the session time zone or ANSI mode.
"""
