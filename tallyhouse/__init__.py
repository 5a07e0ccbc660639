"""Clean, repair and report per-town referendum returns on Apache Spark."""

__version__ = "0.1.0"
