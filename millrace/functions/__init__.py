"""Column expressions. All but the Avro fallback are built from Spark functions and run inside the JVM."""
