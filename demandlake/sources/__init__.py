"""I/O for input tables, landed files, published outputs and scratch storage."""
