"""Raw-table schemas, readers and warehouse writers."""
