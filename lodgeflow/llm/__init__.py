"""Operators that prepare text for training language models, each over a DataFrame of documents or conversations."""
