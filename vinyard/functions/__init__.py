"""Column expressions."""

from vinyard.functions import columns
from vinyard.functions.similarity import score_distinct_pairs, similarity, similarity_score

__all__ = ["columns", "score_distinct_pairs", "similarity", "similarity_score"]
