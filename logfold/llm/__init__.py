"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Documents have an integer `doc_id` and a `text` column; other
columns are ignored or passed through. An added column replaces any existing one with the same name.
"""
