"""Column expressions: per-row work kept inside the JVM."""
