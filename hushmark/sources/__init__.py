"""Readers and writers for any Hadoop-compatible file system. This package never deletes persistent data."""
