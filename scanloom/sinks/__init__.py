"""Sinks for Parquet tables, route-partitioned output and plain files. Sinks never delete or overwrite data."""
