"""Column expressions and window statistics shared by the operators."""
