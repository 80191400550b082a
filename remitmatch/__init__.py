"""Payment-to-invoice reconciliation on Spark.

Payments are linked to invoices through the invoice or purchase-order numbers
found in their free-text reference, operational notes are attached to the
invoices they talk about, and every case is classified by deterministic rules
into a status with a confidence, an outstanding balance, a suggested action and
a plain-language explanation. Every step is a DataFrame transformation planned
by Catalyst; only the name-similarity score and the optional explanation
rewrite run Python inside tasks.
"""

from remitmatch.config import DEFAULT_CONFIG, ReconConfig

__all__ = ["DEFAULT_CONFIG", "ReconConfig"]
