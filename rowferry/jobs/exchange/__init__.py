"""Jobs that import and export user data via CSV files and databases."""
