"""Parse fetched pages into typed rows.

Each page type has a ``parse_*_pages`` function that returns one row per page: its keys, the
extracted raw fields, and a ``reason`` if it is invalid. Python only extracts the raw fields.
Validation, casting and all downstream steps use Spark expressions, without shuffling the HTML.
"""
