"""Preparation of language-model training data: chat formatting, tokenizing,
packing, licence scans, quality and language models, exact, near and passage
de-duplication, and exact nearest-vector search."""
