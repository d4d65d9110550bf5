"""Column expressions that use only Spark built-ins, so rows never leave the JVM."""
