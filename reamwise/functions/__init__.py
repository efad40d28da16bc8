"""Column expressions shared by the jobs: text, calendar, scores and geometry."""
