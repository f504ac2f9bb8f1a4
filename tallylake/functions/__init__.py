"""Column expressions for CSV cells, dates and monetary values. All of them run in the JVM."""
