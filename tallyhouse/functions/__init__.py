"""Column expressions and DataFrame helpers that use only Spark built-ins, with no UDFs."""
