"""Column expressions and skew-resistant DataFrame utilities shared by the operators."""
