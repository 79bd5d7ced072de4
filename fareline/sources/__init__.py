"""Reading and writing: tables, files, layouts and databases."""
