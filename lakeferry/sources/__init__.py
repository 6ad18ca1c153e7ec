"""Readers for the log and its control tables."""
