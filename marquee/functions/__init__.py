"""Column expressions shared by the jobs: text cleaning, parsing and sort orders."""
