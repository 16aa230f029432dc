"""Lossless transfer of text between directories, container formats and the raw layer."""
