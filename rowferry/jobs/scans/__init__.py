"""Table scans, source queries and pagination."""
