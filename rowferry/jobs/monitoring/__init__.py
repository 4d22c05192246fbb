"""Reports on past runs."""
