"""Column expressions that parse and format values. All of them run inside the JVM."""
