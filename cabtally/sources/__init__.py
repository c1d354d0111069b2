"""Input file readers and persistence of tables, scratch data and metadata on shared storage."""
