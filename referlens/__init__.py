"""referlens: referral-programme analytics on Spark.

Lands exported referral sheets and uploaded workbooks as typed tables,
profiles them (filter values, date bounds, date quality), filters referrals
by creation window and facet choices, ranks referrers by how many referrals
they made, and writes the selected rows back out as spreadsheet workbooks.
Every operation is a plain ``DataFrame -> DataFrame`` function so that
Catalyst can prune, push down and fuse the whole pipeline.
"""

from referlens.schema import (
    CANONICAL_COLUMNS,
    FACETS,
    LANDED_COLUMNS,
    MISSING_TOKENS,
    ReferralFilter,
)

__all__ = [
    "CANONICAL_COLUMNS",
    "FACETS",
    "LANDED_COLUMNS",
    "MISSING_TOKENS",
    "ReferralFilter",
]
