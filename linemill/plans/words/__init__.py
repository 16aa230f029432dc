"""Word counts and an inverted index over plain text."""
