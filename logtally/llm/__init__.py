"""Operators that turn a text corpus into training data for language models.

Documents are rows with a `doc_id` and a `text`, and embeddings are rows with a `vec_id` and an
`embedding`. Nothing else in the library depends on this package.
"""
