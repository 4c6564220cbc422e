"""Column expressions. All use only built-in Spark functions and return null on malformed input."""
