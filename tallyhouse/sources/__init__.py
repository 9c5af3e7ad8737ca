"""Read exports and write results on any file system that Spark supports."""
