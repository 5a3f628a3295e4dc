"""Preparing text corpora for language-model training, at the size of a cluster."""
