"""Operators for preparing language-model training data from large text corpora."""

from canicula.session import ship_code

ship_code()
