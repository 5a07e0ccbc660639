"""Models trained on clean election returns. Fitting and scoring both run on Spark."""
