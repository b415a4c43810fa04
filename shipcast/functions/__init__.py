"""Column expressions shared by the operators: parsing, metrics and status bands."""
