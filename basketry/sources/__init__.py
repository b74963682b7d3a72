"""Readers for the marketplace tables and raw files, and storage for results."""
