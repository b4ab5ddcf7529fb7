"""Training-data preparation: documents are scored, de-duplicated, cleaned and packed."""
