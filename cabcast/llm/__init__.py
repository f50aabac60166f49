"""Text-corpus operators for preparing training data: duplicates, licences, privacy, scoring, encoding, packing."""
