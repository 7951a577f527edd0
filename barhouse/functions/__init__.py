"""Column expressions for times, numbers and symbols. All of them run inside the JVM."""
