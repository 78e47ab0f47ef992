"""Feature specs: the named binary features of a record format and its label domain.

A spec is metadata (a few dozen rows at most), so it is read to the driver once
and turned into literal column expressions; record data never leaves the
executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABEL_FEATURE = "output"
MAX_SPEC_ROWS = 10_000


@dataclass(frozen=True)
class Feature:
    name: str
    first: str   # coded 0
    second: str  # coded 1


@dataclass(frozen=True)
class Spec:
    features: tuple[Feature, ...]
    label: Feature

    @property
    def size(self) -> int:
        return len(self.features)


def load_spec(feature_specs: DataFrame, spec_name: str) -> Spec:
    """Read one spec (features ``0..F-1`` then the label domain at ``F``)."""
    rows = (feature_specs.filter(F.col("spec_name") == spec_name)
            .select("pos", "feature", "first", "second").distinct()
            .limit(MAX_SPEC_ROWS + 1).collect())
    if not rows or len(rows) > MAX_SPEC_ROWS:
        raise ValueError(f"spec {spec_name!r} has {len(rows)} rows")
    rows = sorted(rows, key=lambda r: r.pos)
    if [r.pos for r in rows] != list(range(len(rows))):
        raise ValueError(f"spec {spec_name!r} positions are not 0..{len(rows) - 1}")
    *feats, label = [Feature(r.feature, r.first, r.second) for r in rows]
    if label.name != LABEL_FEATURE:
        raise ValueError(f"spec {spec_name!r} does not end with the label domain")
    return Spec(tuple(feats), label)


def code(value: Column, first: str | Column, second: str | Column) -> Column:
    """0 for the first value, 1 for the second, -1 for anything else (case-sensitive)."""
    return F.when(value == first, 0).when(value == second, 1).otherwise(-1)


def encode_features(values: Column, spec: Spec, start: int = 0) -> Column:
    """``array<int>`` of codes for the ``F`` tokens of ``values`` that begin at ``start``."""
    return F.array(*[code(F.get(values, start + i), f.first, f.second) for i, f in enumerate(spec.features)])


def encode_label(label: Column, spec: Spec) -> Column:
    return code(label, spec.label.first, spec.label.second)


def spec_rows(spec: Spec) -> list[tuple[int, str, str, str]]:
    return [(i, f.name, f.first, f.second) for i, f in enumerate(spec.features + (spec.label,))]
