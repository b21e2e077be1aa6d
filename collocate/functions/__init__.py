"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from collocate.functions.text import decade_of, strip_controls, tokens_of
from collocate.functions.score import (
    cell_counts, llr_score, log_likelihoods, pair_probabilities_cols, ranking_score)

__all__ = [
    "decade_of", "strip_controls", "tokens_of", "cell_counts", "llr_score",
    "log_likelihoods", "pair_probabilities_cols", "ranking_score",
]
