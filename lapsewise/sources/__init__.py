"""Reading and writing tables, reports and intermediate results."""
