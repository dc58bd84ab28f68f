"""Statistical estimates and models. Spark aggregates the data, and only the small summaries are solved locally."""
