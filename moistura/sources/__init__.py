"""Table scans and the file sources and sinks of the jobs."""
