"""I/O for raw tables, the warehouse, file system directories and external services."""
