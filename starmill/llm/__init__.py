"""Operators that turn raw text, web pages and conversations into training data for language models.

See this package's README for a description of each operator. The rest of the library does not depend on this package.
"""
