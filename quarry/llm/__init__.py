"""Operators that turn a raw text corpus into training data, and the queries that apply them."""
