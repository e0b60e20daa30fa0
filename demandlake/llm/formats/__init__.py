"""Byte layouts of the files that tasks write and read."""
