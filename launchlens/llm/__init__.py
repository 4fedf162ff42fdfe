"""Operations for preparing text corpora that train language models."""
