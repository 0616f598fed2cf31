"""Column expressions shared by the operators: exact rounding, measures, parsing, time literals."""
