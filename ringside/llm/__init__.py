"""Operators that turn raw text, web pages and chats into training data for language models.

Nothing else in the library imports this package. Every operator takes the names of its input columns
and reads only those, so additional columns may have any name.
"""
