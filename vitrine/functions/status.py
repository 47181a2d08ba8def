"""Order status values.

The shop's systems write three canonical statuses, in Unicode NFC with this
exact case.  Reports compare statuses byte for byte: spelling variants (other
case, surrounding spaces, decomposed accents) are not treated as canonical.
"""

from __future__ import annotations

# Canonical status values: delivered, cancelled, refunded.
DELIVERED = "Livrée"
CANCELLED = "Annulée"
REFUNDED = "Remboursée"

CANONICAL_STATUSES: tuple[str, ...] = (DELIVERED, CANCELLED, REFUNDED)
