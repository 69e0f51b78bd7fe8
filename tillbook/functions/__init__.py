"""Column expression helpers. Each takes column names or SQL expression strings and is evaluated in the JVM."""
