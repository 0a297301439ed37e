"""Batch jobs that move data between layers, and the metadata that configures them."""
