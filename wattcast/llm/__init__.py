"""Operators that prepare text, chat and vector corpora for language-model training."""
