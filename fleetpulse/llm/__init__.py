"""Spark jobs that prepare text corpora for training language models."""
