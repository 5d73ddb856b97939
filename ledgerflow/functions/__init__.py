"""Column expressions shared by the operators: money, dates and text."""
