"""Read raw inputs and publish datasets on any file system that Spark can access."""
