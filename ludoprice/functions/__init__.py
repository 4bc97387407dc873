"""Column-level functions: title normalisation, terms, labels and formats."""
