"""Reading and writing: layers, tables, landing folders and scratch space."""
