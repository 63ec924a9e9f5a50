"""End-to-end jobs that read and write tables in a single namespace and return a report."""
