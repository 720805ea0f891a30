"""Column expressions shared by the operators: status classes, measures, parsing."""
