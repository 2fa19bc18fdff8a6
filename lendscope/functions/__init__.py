"""Column expressions that use only Spark built-in functions, so all rows are processed in the JVM."""
