"""End-to-end jobs: each reads its tables or export files and returns a DataFrame."""
