"""Column expressions for timestamps, ids, text, JSON and metrics. All of them run in the JVM."""
