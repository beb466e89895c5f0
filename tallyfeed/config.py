"""Constants shared by the feeds: names, channel lists, labels and defaults."""

from __future__ import annotations

import datetime as dt

# The four feeds, in the order a full run processes them.
FEEDS = ("digital", "physical", "debit_cnp", "credit_cnp")

# Channel codes that make a digital or physical day publishable: a day passes
# the channel check when any result cell equals one of these exactly.
KNOWN_CHANNELS = ("APP", "SVP", "SVE", "SUC", "CB", "ALM")

# Channel tags of the physical feed: branch tellers and banking agents.
BRANCH_TAG = "SUC"
AGENT_TAG = "CB"

# Purchase group label and the card-not-present spelling each card system uses.
PURCHASE_GROUP = "COMPRA"
DEBIT_NOT_PRESENT = "No Presente"
CREDIT_NOT_PRESENT = "No presente"

# Default business-date span of the feeds and the default run parameters.
DEFAULT_START = dt.date(2023, 12, 1)
DEFAULT_END = dt.date(2024, 2, 29)
DEFAULT_RUN_DATE = dt.date(2024, 3, 1)
DEFAULT_FIRST_DATE = dt.date(2023, 12, 1)

# Run outcomes recorded in the run history.
SUCCEEDED = "succeeded"
FAILED = "failed"
UP_TO_DATE = "up_to_date"


def as_date(value) -> dt.date | None:
    """Accept a date, a datetime or an ISO ``yyyy-MM-dd`` string. None, the end
    of a range without one, stays None."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
