"""Data sources and storage: files, archives, tables and logs."""
