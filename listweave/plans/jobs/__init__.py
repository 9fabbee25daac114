"""Jobs that read delivered list files and write match files."""
