"""Text-corpus operators: cleaning, deduplication, scoring and encoding of training documents."""
