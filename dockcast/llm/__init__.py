"""Operations for preparing text corpora at scale: scoring, cleaning, de-duplication, packing."""
