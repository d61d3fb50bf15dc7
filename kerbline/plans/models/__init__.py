"""Models trained and scored on Spark. Rows with identical feature values are aggregated before training."""
