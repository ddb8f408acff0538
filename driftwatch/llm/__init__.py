"""Preparation of text corpora for language-model training: cleaning, de-duplication, mixing, search and tokenising."""
