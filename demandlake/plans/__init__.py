"""Batch jobs that chain operators to transform an input and write the outputs."""
