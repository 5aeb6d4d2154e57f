"""Reading raw tables and writing stored, partitioned tables."""
