"""Operators that prepare text corpora for training language models."""

from givelens.session import ship_code

ship_code()  # their tasks run this package's code, which executors need not have
