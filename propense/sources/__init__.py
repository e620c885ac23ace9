"""I/O for tables, text files, JSON documents and the shared working directory."""
