"""Column expressions: text cleaning, row hashes, dates and typed JSON values."""
