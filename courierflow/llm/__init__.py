"""Training-data preparation: text clean-up, de-duplication, mixing, tokenising and search as Spark jobs."""
