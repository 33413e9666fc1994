"""Preparation of text for language-model training: scoring, deduplication,
decontamination, tokenization, chat formatting and sharding of documents."""
