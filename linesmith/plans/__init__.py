"""Complete reports over a folder of tables, and file-to-file jobs."""
