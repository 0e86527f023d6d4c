"""Readers that turn stored tables and raw deliveries into typed DataFrames."""
