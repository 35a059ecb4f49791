"""Text preprocessing for language-model training: extraction, filtering, deduplication, sanitising and packing."""
