"""Column expressions shared by the jobs: JSON, dates, ratios and text."""
