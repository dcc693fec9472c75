"""Aggregates and ranks for rows nested in groups and subgroups, e.g. matches and their teams.

Window functions are the cheapest way to compute these, but they process each group in one task.
To handle skew, ``per_group`` splits the input once and applies the same transform to both parts:

* small groups are shuffled once by key and use window functions (``SmallGroups``);
* hot groups stay distributed and use aggregations and joins (``DistributedGroups``).

A transform is written once, against the ``Groups`` interface::

    def with_kill_share(df, matches):
        df = matches.attach(df, match_kills=F.sum("kills"))
        return df.withColumn("share", F.try_divide("kills", "match_kills"))

    per_group(players, "match_id", with_kill_share)

Rows with a null key belong to no group. They are retained, with nulls in group-derived columns.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    col,
    desc,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from placewise.functions.aggregates import Aggregate
from placewise.functions.missing import all_not_null
from placewise.functions.scalars import alias_columns
from placewise.operators.ordering import with_ordinal, with_running_total
from placewise.operators.skew import HotKeys, fits_broadcast, lookup_join
from placewise.operators.wide_ranks import look_up_ranks, rank_small_groups
from placewise.runtime import scratch_table, run_concurrently

FANNED_OUT_ROWS_PER_TASK = 2_000_000
SUBGROUPS_PER_BLOCK = 50_000


@dataclass(frozen=True)
class Groups(ABC):
    """Group-level operations available to a transform passed to ``per_group``.

    An aggregate is a single call such as ``F.max("kills")``, or a ``CompositeAggregate``.
    """

    key: str
    subgroup: str | None = None

    @property
    def subgroup_keys(self) -> list[str]:
        """The composite key of a subgroup, since its ID need not be unique across groups."""
        if self.subgroup is None:
            raise ValueError("name the subgroup column when calling per_group")
        return [self.key, self.subgroup]

    def attach(self, rows: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Add group-level aggregates to each row."""
        return self._attach(rows, [self.key], aggregates)

    def attach_subgroup(self, rows: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Add subgroup-level aggregates to each row."""
        return self._attach(rows, self.subgroup_keys, aggregates)

    @abstractmethod
    def subgroups(self, rows: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Aggregate to one row per subgroup."""

    @abstractmethod
    def number(self, rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
        """Add ``ordinal``, the 1-based row number in each group. ``order_by`` must have no ties."""

    @abstractmethod
    def rank(
        self,
        rows: DataFrame,
        value: str,
        name: str,
        weight: str | None = None,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Add column ``name`` with each row's rank in its group, by ``value`` descending.

        Ties get their average rank. Each row occupies ``weight`` positions (one by default), so a
        top row with weight four has rank 2.5. Null values occupy no positions and get a null rank;
        convert NaN to null first. Each combination of the ``by`` columns is ranked separately.
        """

    def rank_and_count(
        self, rows: DataFrame, value: str, name: str, count: str, max_col: str
    ) -> DataFrame:
        """Rank a low-cardinality column and add the group's row count and maximum value."""
        group_aggs = {count: F.count("*"), max_col: F.max(value)}
        return self.attach(self.rank(rows, value, name), **group_aggs)

    @abstractmethod
    def standings(
        self,
        rows: DataFrame,
        of_group: Mapping[str, Aggregate],
        of_subgroup: Mapping[str, Aggregate],
        places: Mapping[str, Column],
    ) -> DataFrame:
        """Add group and subgroup aggregates, and rank subgroups by any number of expressions.

        ``places`` maps output column names to expressions over those aggregates. Subgroups are
        ranked as in ``rank``, weighted by row count, and each row gets its subgroup's rank.
        """

    @abstractmethod
    def _attach(
        self, rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Aggregate]
    ) -> DataFrame:
        """Compute aggregates grouped by ``keys`` and add them to each row."""


@dataclass(frozen=True)
class SmallGroups(Groups):
    """Groups known to fit in a single task. All operations share one shuffle on the group key.

    ``tasks`` sets the number of partitions; by default, Spark chooses it.
    """

    tasks: int | None = None

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition by group key. Spark skips the shuffle if the partitioning already matches."""
        return (
            rows.repartition(self.tasks, self.key)
            if self.tasks
            else rows.repartition(self.key)
        )

    def subgroups(self, rows, **aggregates):
        partitioned_df = self.dealt(rows.dropna(subset=self.subgroup_keys))
        return partitioned_df.groupBy(*self.subgroup_keys).agg(
            *alias_columns(aggregates)
        )

    def number(self, rows, order_by):
        row_number = F.row_number().over(
            Window.partitionBy(self.key).orderBy(*order_by)
        )
        return rows.withColumn(
            "ordinal", when(all_not_null(self.key), row_number.cast("long"))
        )

    def rank(self, rows, value, name, weight=None, by=()):
        weight_sum = F.sum(weight or lit(1))
        cumulative_window = Window.partitionBy(self.key, *by).orderBy(desc(value))
        ties_window = cumulative_window.rangeBetween(
            Window.currentRow, Window.currentRow
        )
        avg_rank = (
            weight_sum.over(cumulative_window) - (weight_sum.over(ties_window) - 1) / 2
        )
        return rows.withColumn(name, when(all_not_null(self.key, *by, value), avg_rank))

    def standings(self, rows, of_group, of_subgroup, places):
        # Aggregate subgroups first so the group windows and the ranking reuse their sort order.
        enriched_df = self.attach(self.attach_subgroup(rows, **of_subgroup), **of_group)
        values = when(all_not_null(*self.subgroup_keys), array(*places.values()))
        values = values.otherwise(array_repeat(lit(None), len(places)))
        ranked_df = rank_small_groups(
            enriched_df, self.key, values, "_places", self.tasks
        )
        rank_cols = (get("_places", i).alias(name) for i, name in enumerate(places))
        return ranked_df.select(*enriched_df.columns, *rank_cols)

    def _attach(self, rows, keys, aggregates):
        window = Window.partitionBy(*keys)
        has_keys = all_not_null(*keys)
        return rows.withColumns(
            {name: when(has_keys, agg.over(window)) for name, agg in aggregates.items()}
        )


class DistributedGroups(Groups):
    """Groups of any size. Aggregates are computed across partitions and joined back to the rows."""

    def subgroups(self, rows, **aggregates):
        return self._summary(rows, self.subgroup_keys, aggregates).drop("_rows")

    def number(self, rows, order_by):
        numbered_df = with_ordinal(rows, order_by, by=[self.key])
        return numbered_df.withColumn(
            "ordinal", when(all_not_null(self.key), col("ordinal"))
        )

    def rank(self, rows, value, name, weight=None, by=()):
        return self._ranker(rows, value, name, weight, by)(rows)

    def rank_and_count(self, rows, value, name, count, max_col):
        # Wrap the value in a struct to make the count and join null-safe.
        keyed_df = rows.withColumn("_value", struct(value))
        keys = [self.key, "_value"]
        value_counts = self._summary(keyed_df, keys, {})
        if not fits_broadcast(value_counts):
            return super().rank_and_count(rows, value, name, count, max_col)
        # Counts small enough to broadcast fit in one partition, where windows need no shuffle.
        groups = SmallGroups(self.key)
        coalesced = value_counts.coalesce(1).select("*", "_value.*")
        ranked_df = groups.rank(coalesced, value, name, weight="_rows")
        lookup = groups.attach(
            ranked_df, **{count: F.sum("_rows"), max_col: F.max(value)}
        )
        return keyed_df.join(broadcast(lookup.drop(value, "_rows")), keys, "left").drop(
            "_value"
        )

    def standings(self, rows, of_group, of_subgroup, places):
        keys = self.subgroup_keys
        block_keys = [self.key, "_block"]
        # Ranks do not depend on block assignment. Materializing the subgroups keeps it stable.
        block_id = floor(monotonically_increasing_id() / SUBGROUPS_PER_BLOCK)
        group_stats, subgroup_stats = run_concurrently(
            rows.sparkSession,
            lambda: self._summary(rows, [self.key], of_group),
            lambda: self._summary(rows, keys, {**of_subgroup, "_block": block_id}),
        )
        join_group_stats = self._joiner(group_stats, [self.key])

        # Unpivot the expressions into one column so they are all ranked in the same few stages.
        values = array(*places.values()).cast("array<double>")
        enriched_df = join_group_stats(subgroup_stats)
        unpivoted_df = enriched_df.select(
            *block_keys, "_rows", posexplode(values).alias("_formula", "_value")
        ).dropna()
        join_ranks = self._ranker(
            unpivoted_df, "_value", "_place", "_rows", ["_formula"]
        )
        # Look up each distinct value once per block to avoid shuffling or sorting unpivoted rows.
        rank_lookup = join_ranks(unpivoted_df.drop("_rows").distinct())
        ranked_df = look_up_ranks(
            enriched_df, rank_lookup, block_keys, values, "_places"
        )
        rank_cols = (get("_places", i).alias(name) for i, name in enumerate(places))
        subgroup_ranks = ranked_df.select(
            *subgroup_stats.drop("_block").columns, *rank_cols
        )
        return join_group_stats(self._joiner(scratch_table(subgroup_ranks), keys)(rows))

    def _attach(self, rows, keys, aggregates):
        return self._joiner(self._summary(rows, keys, aggregates), keys)(rows)

    def _ranker(
        self,
        rows: DataFrame,
        value: str,
        name: str,
        weight: str | None,
        by: Sequence[str],
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that joins ranks from ``rows`` (see ``rank``) to any DataFrame."""
        rank_keys = [self.key, *by]
        value_weights = (
            rows.where(all_not_null(*rank_keys, value))
            .groupBy(*rank_keys, value)
            .agg(F.sum(weight or lit(1)).alias("_rows"))
        )
        totals_df = with_running_total(
            value_weights, [desc(value)], col("_rows"), rank_keys
        )
        avg_rank = col("weight_before") + (col("_rows") + 1) / 2
        rank_lookup = scratch_table(
            totals_df.select(*value_weights.columns, avg_rank.alias(name))
        )
        return self._joiner(rank_lookup, [*rank_keys, value])

    @staticmethod
    def _summary(
        rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Aggregate]
    ) -> DataFrame:
        """Materialize one row per non-null key with its aggregates and row count (``_rows``)."""
        grouped = rows.dropna(subset=list(keys)).groupBy(*keys)
        return scratch_table(
            grouped.agg(F.count("*").alias("_rows"), *alias_columns(aggregates))
        )

    @staticmethod
    def _joiner(
        summary: DataFrame, keys: Sequence[str]
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that left-joins a DataFrame to a materialized summary.

        The whole summary is broadcast if it is small enough; otherwise only its hottest keys are.
        """
        if fits_broadcast(summary):
            return lambda rows: rows.join(
                broadcast(summary.drop("_rows")), list(keys), "left"
            )
        hot_keys = HotKeys.find(summary, keys, weight="_rows")
        return lambda rows: lookup_join(rows, summary.drop("_rows"), keys, hot=hot_keys)


GroupTransform = Callable[[DataFrame, Groups], DataFrame]


def per_group(
    rows: DataFrame,
    key: str,
    transform: GroupTransform,
    subgroup: str | None = None,
    sized_by: DataFrame | None = None,
    fan_out: int = 1,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Apply a transform with no cross-group dependencies, distributing hot groups across tasks.

    Group sizes are computed from ``rows``, or from ``sized_by`` if a cheaper source is available.
    Spark sizes tasks by their input, so if the transform expands each subgroup into many rows, set
    ``fan_out`` to that number. If it makes rows much wider, set ``rows_per_task`` to the number of
    rows a task can sort in memory.
    """
    sizing_df, num_tasks = rows if sized_by is None else sized_by, None
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if fan_out > 1:
        num_tasks = max(
            sizing_df.count() * fan_out // FANNED_OUT_ROWS_PER_TASK + 1, parallelism
        )
    elif rows_per_task and (row_count := sizing_df.count()) > rows_per_task:
        num_tasks = parallelism * math.ceil(row_count / (parallelism * rows_per_task))
    small = SmallGroups(key, subgroup, num_tasks)
    distributed = DistributedGroups(key, subgroup)

    def transform_small_groups(df: DataFrame) -> DataFrame:
        return transform(small.dealt(df) if rows_per_task and num_tasks else df, small)

    hot_keys = HotKeys.find(sizing_df, [key])
    if not hot_keys:
        return transform_small_groups(rows)
    if not hot_keys.lists_all:
        return transform(rows, distributed)
    # Hot-key rows are read several times, so materialize them to avoid refiltering the input.
    small_result, hot_result = run_concurrently(
        rows.sparkSession,
        lambda: transform_small_groups(rows.where(~hot_keys.rows)),
        lambda: transform(scratch_table(rows.where(hot_keys.rows)), distributed),
    )
    return small_result.unionByName(hot_result)
