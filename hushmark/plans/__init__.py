"""End-to-end batch jobs. Each is idempotent and can be rerun after a failure without data loss or duplicates."""
