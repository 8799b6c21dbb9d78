"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage, so it can be left out of a deployment.
"""
