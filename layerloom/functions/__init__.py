"""Column expressions over vectors, topologies and timestamps. All of them run inside the JVM."""
