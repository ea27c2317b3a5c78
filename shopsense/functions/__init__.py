"""Column expressions shared by the jobs: address, time, cleaning and text rules."""
