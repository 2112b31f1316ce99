"""Column functions: validation rules and field functions, all built-in Spark expressions."""
