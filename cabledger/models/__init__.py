"""Models trained on the feeds. Spark aggregates the rows, and models are fitted to the result."""
