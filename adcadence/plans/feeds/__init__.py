"""Validation and loading of ad feed CSV files."""
