"""Operators: the cleaning stage, lemmas, vocabulary, features, models, balancing, metrics."""
