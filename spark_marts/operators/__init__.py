"""Relational building blocks shared by the reporting jobs."""
