"""Preparing documents and conversations as training data for language models."""
