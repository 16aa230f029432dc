"""Movie ratings: JSON parsing, warehouse tables, summaries and recommendations."""
