"""Column expressions for cleaning strings, numbers and timestamps. All run in the JVM, and none raises on bad data."""
