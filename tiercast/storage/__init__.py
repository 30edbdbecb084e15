"""Storage utilities for files, versioned outputs and scratch space on any Spark-supported file system."""
