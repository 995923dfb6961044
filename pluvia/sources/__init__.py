"""Table readers and writers, upload and export parsing."""
