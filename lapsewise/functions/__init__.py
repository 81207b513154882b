"""Column expressions. Nothing here triggers a Spark job or depends on the session time zone."""
