"""Column expressions for delimited text and arrays. All of them run inside the JVM."""
