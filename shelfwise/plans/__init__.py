"""End-to-end queries and batch jobs over a folder of named tables."""
