"""Column expressions shared by the jobs: CSV fields, words, guards, event time."""
