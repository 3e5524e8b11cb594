"""Column expressions, all built from Spark functions so that they run in the JVM."""
