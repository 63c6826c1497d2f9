"""Sums and order-dependent folds over a log of 8-byte amounts."""
