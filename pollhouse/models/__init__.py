"""Models for tickets and samples, trained with Spark ML and evaluated on held-out data."""
