"""Column expressions shared by the operators: time, paths, measures."""
