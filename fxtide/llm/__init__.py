"""Jobs that prepare text and vectors for training language models.

Nothing else in the library imports this subpackage.
"""
