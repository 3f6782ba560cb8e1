"""Preparing text for language-model training: decontamination, quality, deduplication, mixing,
personal data, chat formatting, token counts, web archives and token storage, as Spark jobs."""
