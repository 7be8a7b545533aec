"""Column builders: guarded arithmetic, seed and ID parsing, loss terms, checks."""

from bracketry.functions.columns import (
    clip_probability,
    fail_unless,
    log_loss_term,
    matchup_id,
    ratio,
    split_matchup_id,
)
