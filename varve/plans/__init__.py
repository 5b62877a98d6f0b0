"""Batch jobs for bronze snapshots, silver histories, gold marts, and their checks and reports."""
