"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator over DataFrames; ``queries`` applies them to
the document tables with production parameters.
"""
