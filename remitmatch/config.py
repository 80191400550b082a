"""Tunable constants of the reconciliation rules.

The defaults reproduce the rule set the product is specified by; a team can
pass its own ``ReconConfig`` to every job to change id widths, keyword lists or
the action map without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Statuses a case can take.
MATCHED = "Matched"
PARTIAL = "Partial Match"
NEEDS_REVIEW = "Needs Review"
SUSPICIOUS = "Suspicious"
UNMATCHED = "Unmatched"
STATUSES = (MATCHED, PARTIAL, NEEDS_REVIEW, SUSPICIOUS, UNMATCHED)

# Keyword rules over the evidence text, in priority order: the first rule whose
# pattern is found (case-insensitive) gives the status.
TEXT_RULES = (
    (SUSPICIOUS, r"twice|duplicate|same payment|accidentally"),
    (NEEDS_REVIEW, r"verify|manually review|(?<![\p{L}\p{Nd}_])EUR(?![\p{L}\p{Nd}_])|mismatch"),
    (PARTIAL, r"partial|remaining balance|installment"),
    (MATCHED, r"confirmed|discount|payment applied|invoice.*paid"),
)

# Wider keyword rules used by the exploratory classification.
EXPLORATORY_RULES = (
    (SUSPICIOUS, r"twice|duplicate|same payment|accidentally|doble|double"),
    (NEEDS_REVIEW, r"verify|manually review|review before|EUR.*payment|any.*EUR|mismatch"),
    (PARTIAL, r"partial payment|partial|remaining balance|balance will be paid|installment"),
    (MATCHED, r"confirmed payment|confirmed|applied.*discount|payment applied|invoice.*paid"),
)

# A note that matches this pattern is quoted as the reason for a review.
NOTE_POLICY_PATTERN = r"verify|manually review|review before|(?<![\p{L}\p{Nd}_])EUR(?![\p{L}\p{Nd}_])"

# Status to the operator's next action.
ACTIONS = {
    MATCHED: "Auto-match",
    PARTIAL: "Keep invoice open",
    NEEDS_REVIEW: "Manual review required",
    SUSPICIOUS: "Manual review required",
    UNMATCHED: "Investigate unmatched payment",
}

# Payer placeholder the bank uses when it cannot name the sender.
UNKNOWN_PAYER = "Unknown Vendor"

# Confidence given to cases that link nothing.
UNLINKED_CONFIDENCE = 0.2


@dataclass(frozen=True)
class ReconConfig:
    """Parameters of one reconciliation run."""

    id_digits: int = 8
    po_digits: int = 8
    text_rules: tuple = TEXT_RULES
    note_policy_pattern: str = NOTE_POLICY_PATTERN
    actions: dict = field(default_factory=lambda: dict(ACTIONS))
    unknown_payer: str = UNKNOWN_PAYER
    unlinked_confidence: float = UNLINKED_CONFIDENCE
    rewrite_batch_size: int = 40


DEFAULT_CONFIG = ReconConfig()
