"""Data sources and storage: extracts, databases, JSON files and lake tables."""
