"""Read input tables and write results on any Spark-accessible file system."""
