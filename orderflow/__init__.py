"""orderflow: an event-sourced order service re-expressed as Spark jobs.

Orders and rule verdicts live in keyed, append-only logs.  The jobs in this
package decode those logs, judge orders with the fraud, stock and credit
rules, count passing verdicts in session windows, validate and settle the
orders that reach a quorum, and keep current tables of orders, wallets,
products, users and contracts -- as batch DataFrame jobs and as Structured
Streaming queries.
"""

__all__ = ["session", "schemas"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run on executors (the ordered folds) are
# shipped by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
