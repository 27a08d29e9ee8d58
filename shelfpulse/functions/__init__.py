"""Column expressions. All use only Spark built-ins and run without Python workers."""
