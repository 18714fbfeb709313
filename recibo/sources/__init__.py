"""Reading and writing tables, landing folders, documents and databases."""
