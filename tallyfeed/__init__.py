"""tallyfeed: daily transaction-channel feeds on Spark.

Four feeds are computed from raw transaction tables, checked day by day and
published incrementally from a per-feed bookmark:

* ``digital``    successful electronic-channel transactions by channel and key
* ``physical``   accepted branch and banking-agent movements by code
* ``debit_cnp``  debit card-not-present purchases by merchant name
* ``credit_cnp`` the same for credit cards

Every feed query takes a whole date range and answers it in one Spark plan.
"""

from tallyfeed.config import FEEDS, KNOWN_CHANNELS

__all__ = ["FEEDS", "KNOWN_CHANNELS"]
