"""Batch processing for the question-answering service: conversations, responses and answers."""
