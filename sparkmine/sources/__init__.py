"""Readers for landed text lines and writers for reports and tables."""
