"""Raw-table schemas, readers and the versioned table store."""
