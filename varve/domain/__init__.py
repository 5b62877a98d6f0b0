"""Table definitions for the social network: schemas, keys, cleaning and data quality rules."""
