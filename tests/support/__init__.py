"""Synthetic test data and slow, simple reference implementations of the library's jobs."""
