"""Column-expression helpers for messages and time."""
