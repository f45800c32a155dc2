"""Preparing text and vectors for language-model training.

Each module holds one operator with a general DataFrame interface; ``queries``
applies them to the standard tables. Nothing outside this package imports it.
"""
