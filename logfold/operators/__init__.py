"""DataFrame transformations for keyed, ordered records.

DataFrames are unordered, so order-dependent operators take explicit ordering columns. Every
operator handles data skew, where one key accounts for a large fraction of the rows; see `skew`.
"""
