"""Substring search expressed as an equi-join."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.bloom import BloomFilter
from tillworks.sources.literals import literal_table
from tillworks.sources.warehouse import materialize

ANCHOR_LENGTH = 6


@dataclass(frozen=True)
class NeedleIndex:
    """A prefix index of search strings (needles), used to extract only the substrings of a text that could match.

    Needles match only within their scope, such as a city. Needles and texts are never compared pairwise, so the
    cost stays linear even when the data is skewed toward one scope.
    """

    scope: list[str]
    value: str
    # Row counts per kind, including null values, and the total number of non-null needles.
    kind_sizes: Counter
    needle_count: int
    # Distinct first characters and anchor widths per needle kind: at most six rows per character.
    openings: DataFrame
    # Distinct needle lengths per anchor, where an anchor is a hash of a needle's scope and prefix.
    anchors: DataFrame
    # Most text positions do not start a needle. This drops them before the shuffle for the join with `anchors`.
    anchor_filter: BloomFilter

    @classmethod
    def of(
        cls, needles: DataFrame, scope_cols: Sequence[str], value_col: str
    ) -> "NeedleIndex":
        """Index the non-empty values of `value_col`. The first scope column is their kind and has low cardinality.

        `needles` is read twice: here to count the rows, including null values, and later to build the anchors and
        their Bloom filter, which share one shuffle.
        """
        prefix = F.substring(value_col, 1, ANCHOR_LENGTH)
        opening_cols = (
            scope_cols[0],
            F.substring(value_col, 1, 1).alias("_opening"),
            F.length(prefix).alias("_width"),
        )
        kind_sizes, opening_sizes = Counter(), Counter()
        for kind, first_char, width, count in (
            needles.groupBy(*opening_cols).count().collect()
        ):
            kind_sizes[kind] += count
            if first_char is not None:
                opening_sizes[kind, first_char, width] = count
        openings = literal_table(
            needles.sparkSession,
            list(opening_sizes),
            needles.select(*opening_cols).schema,
        )
        anchors = (
            needles.select(
                F.xxhash64(*scope_cols, prefix).alias("_anchor"),
                F.length(value_col).alias("_length"),
            )
            .where("_length IS NOT NULL")
            .distinct()
        )
        total = opening_sizes.total()
        return cls(
            list(scope_cols),
            value_col,
            kind_sizes,
            total,
            openings,
            anchors,
            _build_anchor_filter(anchors, total),
        )

    def stored(self) -> "NeedleIndex":
        """Return a materialized copy of the index for reuse across batches of texts."""
        anchors = materialize(self.anchors)
        return replace(
            self,
            anchors=anchors,
            anchor_filter=_build_anchor_filter(anchors, self.needle_count).stored(),
        )

    def candidates(self, texts: DataFrame) -> DataFrame:
        """Expand each row of `texts` to one row per distinct candidate substring, which replaces its value.

        The candidates include every needle that occurs anywhere in the text, so an equi-join completes the search.
        """
        text_col = self.value
        substring_sql = f"substring({text_col}, _start, _length)"
        positions = (
            texts.selectExpr("*", f"explode(sequence(1, length({text_col}))) AS _start")
            .selectExpr("*", f"substring({text_col}, _start, 1) AS _opening")
            .join(F.broadcast(self.openings), [self.scope[0], "_opening"])
            .where(f"_start + _width - 1 <= length({text_col})")
            .withColumn(
                "_anchor",
                F.xxhash64(*self.scope, F.substring(text_col, "_start", "_width")),
            )
        )
        return (
            self.anchor_filter.sift(positions, F.col("_anchor"))
            .join(self.anchors, "_anchor")
            .where(
                f"_width = least(_length, {ANCHOR_LENGTH}) AND _start + _length - 1 <= length({text_col})"
            )
            # Deduplicate needles that repeat within a text by keeping only the first occurrence.
            .where(f"instr({text_col}, {substring_sql}) = _start")
            .withColumn(text_col, F.expr(substring_sql))
            .select(*texts.columns)
        )


def _build_anchor_filter(anchors: DataFrame, needle_count: int) -> BloomFilter:
    return BloomFilter.of(anchors, F.col("_anchor"), count=needle_count)
