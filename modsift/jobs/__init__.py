"""End-to-end batch jobs that read tables and write datasets, reports and models."""
