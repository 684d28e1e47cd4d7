"""Column expressions for JSON, numbers, timestamps and signatures. All of them run inside the JVM."""
