"""Corpus preparation for language-model training: Spark operators over document tables."""
