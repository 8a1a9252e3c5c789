"""Column-level building blocks: text folding, safe arithmetic, normalisation, ranking."""
