"""Prepare a text corpus for language-model training.

Nothing else in varve imports this package. Unlike the rest, it runs Python on the executors, so
they need the dependencies from the ``llm`` extra.
"""
