"""Text preprocessing for language-model training: extraction, filtering, deduplication, tokenization and packing."""
