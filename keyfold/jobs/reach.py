"""Incrementally maintain the number of distinct buyer locations per product.

Distinct counts are not additive, so the ``support`` table keeps a reference count of purchases per
product and location. New purchases and user location changes adjust those counts, and the report
changes only when a count transitions to or from zero. An update reads stored state only for users
with new purchases or location changes, and for the counts they affect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sign

from keyfold.functions.nulls import all_not_null
from keyfold.operators.joins import balanced_join, fill_defaults
from keyfold.operators.products import DEFAULT_LOCATION
from keyfold.operators.skew import distinct_pairs
from keyfold.sources.store import Draft, Table

BUYERS = Table(
    "buyers", "user_id string, product_id string", index=("user_id", "product_id")
)
SUPPORT = Table(
    "support",
    "product_id string, user_location string, support bigint, last_change bigint",
    key=("product_id", "user_location"),
)
REACH = Table("reach", "product_id string, n_locations bigint", key=("product_id",))


class ReachUpdate:
    """A report update that deduplicates purchases while the caller computes location changes."""

    def __init__(self, draft: Draft, purchases: DataFrame) -> None:
        self._draft = draft
        self._new = draft.meanwhile(self._take_in, purchases)

    def finish(
        self, locations_table: Table, location_changes: DataFrame | None = None
    ) -> None:
        """Merge new purchases and location changes into the stored report.

        ``locations_table`` (``user_id``, ``user_location``) holds current locations; missing users
        default to ``unknown``. ``location_changes`` has those columns plus ``sign``: 1 for each
        location added since the last update and -1 for each one removed, including ``unknown``.
        """
        new_pairs = self._new.result()
        locations = self._draft.candidates(locations_table, new_pairs.select("user_id"))
        is_unique = locations_table.key == ("user_id",)
        joined = balanced_join(
            new_pairs, locations, "user_id", "left", right_is_unique=is_unique
        )
        changes = fill_defaults(joined, DEFAULT_LOCATION).withColumn("sign", lit(1))
        if location_changes is not None:
            old_pairs = self._draft.base.candidates(
                BUYERS, location_changes.select("user_id").distinct()
            )
            changes = changes.unionByName(
                balanced_join(old_pairs, location_changes, "user_id")
            )
        net_change = F.sum("sign")
        support_deltas = changes.groupBy(*SUPPORT.key).agg(
            net_change.alias("support"), net_change.alias("last_change")
        )
        updated = self._draft.accumulate(SUPPORT, support_deltas, "support")
        reach_delta = sign(updated.support) - sign(
            updated.support - updated.last_change
        )
        product_deltas = (
            updated.filter(reach_delta != 0)
            .groupBy("product_id")
            .agg(F.sum(reach_delta.cast("bigint")).alias("n_locations"))
        )
        self._draft.accumulate(REACH, product_deltas, "n_locations")

    def _take_in(self, purchases: DataFrame) -> DataFrame:
        """Store new (user, product) pairs and return them along with pairs whose user is null."""
        draft = self._draft
        raw_pairs = purchases.select(BUYERS.columns).filter(all_not_null("product_id"))
        anonymous = draft.meanwhile(
            draft.stage, raw_pairs.filter(~all_not_null("user_id")).distinct()
        )
        if draft.has(BUYERS):
            pairs = draft.stage(raw_pairs.filter(all_not_null("user_id")).distinct())
            new_pairs = pairs.join(
                draft.candidates(BUYERS, pairs), BUYERS.columns, "left_anti"
            )
        else:
            new_pairs = distinct_pairs(raw_pairs, *BUYERS.columns)
        return draft.add(BUYERS, new_pairs).unionByName(anonymous.result())
