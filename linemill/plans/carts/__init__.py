"""Shopping carts in a versioned wide-column table: writes, reads, exports and partitioning."""
