"""Feature vectors prepared for repeated passes during training."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, first, lit

from placewise.models.recipes import DEFAULT_SEED
from placewise.operators.copies import split_by_key_uniqueness
from placewise.operators.sampling import TRAIN, VALIDATION, split_by_hash
from placewise.runtime import scratch_table, set_defaults
from placewise.schema import ID_COLUMNS, LABEL

FEATURES_COL = "features"
# The same values as a plain array, which converts to NumPy much faster than a vector does.
FEATURE_VALUES_COL = "feature_values"
# Feature tables are by far the largest output of a run.
FEATURE_COMPRESSION = "zstd"
# The JVM won't JIT-compile longer methods, and fusing dozens of feature expressions exceeds this.
CODEGEN_DEFAULTS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def build_assembler(features: Sequence[str]) -> VectorAssembler:
    """Build the pipeline stage that assembles the feature columns into one vector."""
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL)


@dataclass(frozen=True)
class HoldOut:
    """Train/validation split settings. Splitting on ``match_id`` keeps teammates together."""

    key: str = "player_id"
    share: float = 0.1
    seed: int = DEFAULT_SEED

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a ``split`` column set to 'train' or 'validation'."""
        return split_by_hash(df, self.key, self.share, self.seed)


@dataclass(frozen=True)
class Examples:
    """One row per player: IDs, ``label``, the ``features`` vector, ``split`` and ``copies``."""

    rows: DataFrame
    features: Sequence[str]
    label: str = LABEL

    @staticmethod
    def assemble(
        df: DataFrame,
        features: Sequence[str],
        hold_out: HoldOut,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Select what ``of_stored`` needs from a labelled feature table, plus the ``keep`` columns.

        Features stay in separate columns, which take far less storage than vectors. Also applies
        any ``CODEGEN_DEFAULTS`` that are not already set on the session.
        """
        set_defaults(df.sparkSession, CODEGEN_DEFAULTS)
        feature_exprs = (
            f"ifnull(double(`{name}`), double('NaN')) AS `_{name}`" for name in features
        )
        return hold_out.mark(
            df.select(*ID_COLUMNS, *keep, LABEL, *map(expr, feature_exprs))
        )

    @classmethod
    def of_stored(cls, stored_df: DataFrame, features: Sequence[str]) -> "Examples":
        """Build examples from stored ``assemble`` output, deduplicated and counted per player."""
        columns = _storage_column_names(features)
        unique_df, duplicates_df = split_by_key_uniqueness(stored_df, ["player_id"])
        deduplicated_df = duplicates_df.groupBy(stored_df.drop(*columns).columns).agg(
            *(first(name).alias(name) for name in columns), count("*").alias("copies")
        )
        examples_df = unique_df.withColumn("copies", lit(1)).unionByName(
            scratch_table(deduplicated_df)
        )
        return cls(_with_feature_vector(examples_df, features), features)

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        features: Sequence[str],
        hold_out: HoldOut = HoldOut(),
        keep: Sequence[str] = (),
    ) -> "Examples":
        """Build examples from a labelled feature table, materialised once in a scratch table."""
        stored_df = scratch_table(
            cls.assemble(df, features, hold_out, keep), FEATURE_COMPRESSION
        )
        return cls.of_stored(stored_df, features)

    @classmethod
    def with_copies(
        cls, df: DataFrame, features: Sequence[str], hold_out: HoldOut = HoldOut()
    ) -> "Examples":
        """Like ``prepare``, but keep duplicate rows as separate examples."""
        stored_df = scratch_table(
            cls.assemble(df, features, hold_out), FEATURE_COMPRESSION
        )
        return cls(
            _with_feature_vector(stored_df.withColumn("copies", lit(1)), features),
            features,
        )

    @property
    def train(self) -> "Examples":
        """The training split."""
        return self.where(col("split") == TRAIN)

    @property
    def validation(self) -> "Examples":
        """The validation split."""
        return self.where(col("split") == VALIDATION)

    @property
    def values(self) -> Column:
        """The features as an array column."""
        return (
            col(FEATURE_VALUES_COL)
            if FEATURE_VALUES_COL in self.rows.columns
            else vector_to_array(col(FEATURES_COL))
        )

    def where(self, condition: Column) -> "Examples":
        """Return the examples that match ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def relabelled(self, name: str, label: Column) -> "Examples":
        """Return the same examples with a different label column."""
        return replace(self, rows=self.rows.withColumn(name, label), label=name)


def _storage_column_names(features: Sequence[str]) -> list[str]:
    """Prefix the feature names so the original columns can be kept without name collisions."""
    return [f"_{name}" for name in features]


def _with_feature_vector(stored_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the feature vector and array. Unlike ``build_assembler``, this allows filter pushdown."""
    columns = _storage_column_names(features)
    values = array(*columns)
    return stored_df.withColumns(
        {FEATURES_COL: array_to_vector(values), FEATURE_VALUES_COL: values}
    ).drop(*columns)
