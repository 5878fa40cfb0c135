"""Operators that prepare a text corpus for training a language model. Nothing else in txlens depends on them."""
