"""Column expressions shared by the operators: integer parsing, exact means, sketches."""
