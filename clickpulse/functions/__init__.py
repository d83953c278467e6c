"""Column expressions used by the operators (all JVM-side, no Python UDFs)."""
