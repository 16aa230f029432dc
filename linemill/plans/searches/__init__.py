"""Search log processing: cleansing, per-user counts, sessionization and click reports."""
