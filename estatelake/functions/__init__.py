"""Column expressions shared by operators: time, numbers, codes and text."""
