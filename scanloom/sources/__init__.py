"""Data sources: tables, directory trees, watched folders, lookup files and language profiles."""
