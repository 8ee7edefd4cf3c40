"""Operators that prepare text for language-model training: language
identification, sharding, near-duplicate and repeated-passage removal,
vector search, tokenization, chat rendering, packing, page extraction and
document fingerprints. Nothing outside this package imports it."""
