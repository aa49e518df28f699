"""Input sources: landing folders, table archives, and plain JSON and CSV files."""
