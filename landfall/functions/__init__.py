"""Column expressions shared by the readers, the loader and the reports."""
