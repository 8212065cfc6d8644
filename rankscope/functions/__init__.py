"""Column expressions used by the operators; all of them evaluate inside the JVM."""
