"""Declared schemas and readers / writers for the listing zones."""
