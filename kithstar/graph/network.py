"""The undirected friendship graph, built once and reused across algorithms."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from kithstar.operators.links import (
    LINK_COLUMNS,
    PAIR_COLUMNS,
    symmetrise_edges,
    build_friend_lists,
)
from kithstar.operators.skew import HotKeys
from kithstar.operators.sliced_sets import SlicedSets
from kithstar.sources.scratch import Snapshot, snapshot


@dataclass(frozen=True)
class Network:
    """An undirected graph in which two distinct users are friends if either lists the other."""

    lists: SlicedSets

    @classmethod
    def of(cls, links: DataFrame) -> "Network":
        """Build the network from ``user_id, friend_id`` rows, ignoring duplicates, nulls and self-loops."""
        return cls(
            build_friend_lists(
                symmetrise_edges(
                    links.select(LINK_COLUMNS).filter("user_id <> friend_id"),
                    *LINK_COLUMNS,
                )
            )
        )

    @property
    def hubs(self) -> HotKeys:
        """The high-degree users whose keys need salting in joins on links or friendships."""
        return self.lists.hot_owners

    @property
    def links(self) -> DataFrame:
        """Every friendship in both directions, as ``user_id, friend_id`` rows."""
        return self.lists.entries(*LINK_COLUMNS)

    @property
    def friendships(self) -> DataFrame:
        """One row per friendship, with ``user_a < user_b``."""
        return self.lists.entries(*PAIR_COLUMNS).filter("user_a < user_b")

    @property
    def friendship_count(self) -> int:
        """The number of friendships."""
        return self.lists.member_count // 2

    @property
    def degrees(self) -> DataFrame:
        """``user_id, friend_count`` for every user with at least one friend."""
        return self._degrees.frame

    @property
    def user_count(self) -> int:
        """The number of users with at least one friend."""
        return self._degrees.rows

    @cached_property
    def _degrees(self) -> Snapshot:
        return snapshot(self.lists.sizes("user_id", "friend_count"))

    def to_friends(self, df: DataFrame, row_count: int | None = None) -> DataFrame:
        """Fan out each row to every ``friend_id`` of its ``user_id``. ``df`` has at most ``row_count`` rows."""
        return self.lists.fan_out(df, *LINK_COLUMNS, row_count)

    def mutual_counts(
        self, pairs: DataFrame | None = None, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Add ``mutual_count`` to distinct rows with ``user_a, user_b`` (default: all friendships)."""
        return self.lists.count_shared(
            self.friendships if pairs is None else pairs,
            *PAIR_COLUMNS,
            "mutual_count",
            hot_keys,
        )

    def embedded(self, min_mutual: int) -> "Network":
        """Return the subgraph of friendships that have at least ``min_mutual`` mutual friends in this network."""
        return Network.of(
            self.mutual_counts()
            .filter(f"mutual_count >= {min_mutual}")
            .select(PAIR_COLUMNS)
            .toDF(*LINK_COLUMNS)
        )
