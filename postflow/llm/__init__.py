"""Operators for preparing language-model training text: deduplication, quality and toxicity
filters, decontamination, tokenisation and chat formatting."""
