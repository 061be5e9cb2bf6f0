"""Column expressions. All use built-in Spark functions unless documented otherwise."""
