"""Column expressions shared by the reports: bands, hours, rounding, text."""
