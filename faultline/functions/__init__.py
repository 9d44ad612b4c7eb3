"""Column expressions shared by the operators: times, tags, patterns, JSON type checks, draws."""
