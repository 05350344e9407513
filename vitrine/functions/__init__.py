"""Column expressions. All use built-in Spark functions and are independent of time zone and ANSI mode."""
