"""Document retrieval: chunking, full-text search and vector search."""
