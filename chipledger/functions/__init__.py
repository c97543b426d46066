"""Native Spark column expressions for cleaning scraped text. Malformed input always yields null."""
