"""Preparing text corpora for language-model training: cleaning, matching, formatting and mixing."""
