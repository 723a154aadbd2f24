"""Column expressions that use only built-in Spark functions and do not depend on the session time zone."""
