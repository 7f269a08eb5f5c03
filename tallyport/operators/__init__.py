"""Domain-independent DataFrame operators that have no built-in Spark equivalent."""
