"""Table operators: validate, add fields, route, write, and data-quality reports."""
