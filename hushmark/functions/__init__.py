"""Column expressions. All of them run in the JVM; none starts a job."""
