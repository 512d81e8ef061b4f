"""Preparing text and vectors for language-model training: cleaning, de-duplication, mixing and tokenizing."""
