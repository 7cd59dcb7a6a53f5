"""Reporting jobs composed from the operators."""
