"""Operators for preparing language-model training data: URL and quality filters,
near-duplicate search for documents, lines and vectors, benchmark decontamination,
tokenisation, text extraction and language-model scoring."""
