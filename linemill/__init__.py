"""Linemill: PySpark jobs that turn raw lines and versioned cells into tables and reports."""

__version__ = "0.1.0"
