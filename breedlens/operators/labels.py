"""Class names and their integer labels."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breedlens.operators.ranking import assign_sorted_positions
from breedlens.schemas import BREEDS

MAX_CLASSES = 10_000


def map_lookup(key: Column, mapping: Mapping, value_type: str) -> Column:
    """Look up ``key`` in a small literal mapping, returning null if it is absent."""
    if not mapping:
        return F.lit(None).cast(value_type)
    map_col = F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
    return F.try_element_at(map_col, key).cast(value_type)


def label_as_string() -> Column:
    return F.col("label").cast("string").alias("label_str")


@dataclass(frozen=True, eq=False)
class ClassMap:
    """Mapping between breeds and labels, where a label is an index into the model output.

    Lookups use literal expressions, because a join on so few keys would be skewed.
    """

    labels: Mapping[str, int]

    @classmethod
    def from_table(cls, class_map_df: DataFrame) -> ClassMap:
        rows = class_map_df.select("breed", "label").head(MAX_CLASSES + 1)
        if len(rows) > MAX_CLASSES:
            raise ValueError(f"a class map may have at most {MAX_CLASSES} rows")
        return cls(dict(sorted(rows, key=lambda row: row.label)))

    def __len__(self) -> int:
        return len(self.labels)

    def label_of(self, breed: Column) -> Column:
        """Return the label for ``breed``, or null if there is no exact match."""
        return map_lookup(breed, self.labels, "int")

    def breed_of(self, label: Column) -> Column:
        return map_lookup(
            label, {index: name for name, index in self.labels.items()}, "string"
        )


DEFAULT_CLASS_MAP = ClassMap({breed: label for label, breed in enumerate(BREEDS)})


def index_classes(df: DataFrame, class_col: str = "breed") -> DataFrame:
    """Index the distinct class names from 0 in code point order, and count the rows per class."""
    counts = (
        df.filter(F.col(class_col).isNotNull())
        .groupBy(class_col)
        .agg(F.count("*").alias("n_rows"))
    )
    return assign_sorted_positions(counts, [class_col]).select(
        class_col, F.col("pos").cast("int").alias("class_index"), "n_rows"
    )
