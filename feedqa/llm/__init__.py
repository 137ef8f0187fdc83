"""Operators for preparing text corpora that train language models: token counts, tokenising
and token files, near-duplicate joins, toxicity and quality filters, packing, top-k search,
language-model scoring and main-text extraction."""
