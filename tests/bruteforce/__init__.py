"""Brute-force reference implementation of the rules, using per-contract loops and exact fractions.

It shares no code with the library and uses no lots, blocks, salting or sketches. A table is a list
of dicts, and each attribute of :class:`ReferenceModel` is the expected result of the query with the
same name.
"""

from tests.bruteforce.feed import Feed
from tests.bruteforce.followups import FollowUps


class ReferenceModel(Feed, FollowUps):
    """Lazily computes every expected table for one set of inputs."""
