"""Operators that turn a document corpus into language-model training data.

Each module is one operator: near-duplicate detection on embeddings and on
text fingerprints, subword sampling and scoring, personal-data redaction,
toxicity and quality models, chat formatting and sequence packing.
"""
