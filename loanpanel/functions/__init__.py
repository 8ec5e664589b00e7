"""Column expressions shared by the operators: parsing, paths and loan keys."""
