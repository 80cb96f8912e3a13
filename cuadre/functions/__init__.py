"""Column expression helpers. All use built-in Spark expressions, so they run inside the JVM."""
