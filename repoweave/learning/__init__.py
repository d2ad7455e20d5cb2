"""Models trained on the graph with Spark ML and DataFrame operations."""
