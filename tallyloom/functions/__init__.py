"""Column expressions composed of built-in Spark functions, so they run entirely in the JVM."""
