"""Built-in feed transforms, and helpers for chaining them with custom transforms.

Each transform is declared once, as a :class:`FeedRules` instance. Calling it normalizes a parsed
DataFrame. :mod:`flatbed.operators.feed_rows` applies the same rules to raw lines, file by file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from flatbed.functions import links, times, value_types
from flatbed.functions.sql_text import column
from flatbed.operators import reshape

Transform = Callable[[DataFrame], DataFrame]

TIME_COLUMN = "timestamp"


@dataclass(frozen=True)
class Derived:
    """A column computed from a source column. It replaces any column of the same name."""

    name: str
    kind: int
    source: str
    compute: Callable[[Column], Column]
    #: Whether source values that aren't JSON integers yield null when processing raw lines.
    integers_only: bool = False
    #: Whether to skip this column when its source is missing. Otherwise the source is required.
    optional: bool = False
    #: Columns to drop once this one has been derived.
    consumes: tuple[str, ...] = ()

    def __call__(self, df: DataFrame) -> DataFrame:
        if self.optional and reshape.find_field(df, self.source) is None:
            return df
        source_col = column(reshape.require_field(df, self.source).name)
        derived_df = df.withColumn(self.name, self.compute(source_col))
        return (
            reshape.drop_columns(derived_df, self.consumes)
            if self.consumes
            else derived_df
        )

    @property
    def displaced(self) -> tuple[str, ...]:
        """The input columns that this one replaces or drops."""
        return (self.name, *self.consumes)


@dataclass(frozen=True)
class FeedRules:
    """Rules for normalizing one feed type's nested records into flat rows."""

    #: An array to explode into one row per element. Columns are then named by their leaf key.
    unnest: str | None = None
    #: The array columns to serialize to JSON strings. None means all.
    array_columns: tuple[str, ...] | None = None
    derived: tuple[Derived, ...] = ()
    dropped: tuple[str, ...] = ()
    #: Alternative names that upstream parsers give to dropped fields.
    dropped_when_parsed: tuple[str, ...] = ()
    #: Whether nulls in string columns are filled with the empty string.
    fills_text: bool = False
    #: Whether objects are flattened. If not, they can't be loaded.
    flattens: bool = True

    def __call__(self, df: DataFrame) -> DataFrame:
        if self.unnest:
            df = reshape.flatten_leaves(reshape.explode_array(df, self.unnest))
        elif self.flattens:
            df = reshape.flatten_paths(df)
        df = reshape.drop_columns(df, self.dropped + self.dropped_when_parsed)
        df = reshape.stringify_arrays(df, self.array_columns)
        df = apply_transforms(df, self.derived)
        return reshape.fill_null_strings(df) if self.fills_text else df

    @property
    def required(self) -> tuple[str, ...]:
        """The columns that a file must have to be loaded."""
        return tuple(
            sorted({spec.source for spec in self.derived if not spec.optional})
        )

    @property
    def certain_columns(self) -> dict[str, str]:
        """The names and types of the columns that these rules always produce, even if all null."""
        required_specs = [spec for spec in self.derived if not spec.optional]
        derived_types = {
            spec.name: value_types.type_for_kind(spec.kind) for spec in required_specs
        }
        return (
            dict.fromkeys(self.array_columns or (), value_types.TEXT_TYPE)
            | derived_types
        )

    @property
    def removable(self) -> tuple[str, ...]:
        """The columns that are dropped from some or all files."""
        return self.dropped + tuple(
            name for spec in self.derived for name in spec.consumes
        )


# The field names and timestamp formats used by the three feed types.
COLLECTOR_TIME = Derived(
    TIME_COLUMN,
    value_types.TIME,
    "keen__timestamp",
    times.parse_iso_millis_to_second,
    optional=True,
    consumes=("keen__timestamp", "keen__id", "keen__created_at"),
)
OPENING_TIME = Derived(
    TIME_COLUMN, value_types.TIME, "openedat", times.parse_iso_seconds
)
EPOCH_TIME = Derived(
    TIME_COLUMN,
    value_types.TIME,
    "timestamp",
    times.parse_epoch_seconds,
    integers_only=True,
)
ARTICLE_ID = Derived("article_id", value_types.STRING, "articleid", links.article_id)
VIDEO_ID = Derived("video_id", value_types.STRING, "articleid", links.video_id)

#: Site, push and ad events from an analytics collector.
ANALYTICS = FeedRules(
    derived=(COLLECTOR_TIME,), dropped=("active_ab_tests__mock-test",), fills_text=True
)
#: Envelopes of reading events uploaded by an app.
READER = FeedRules(
    unnest="events",
    array_columns=("authors", "sections"),
    derived=(ARTICLE_ID, VIDEO_ID, OPENING_TIME),
)
#: Email delivery and engagement events.
EMAIL = FeedRules(
    derived=(EPOCH_TIME,), dropped=("smtp-id",), dropped_when_parsed=("smtp_id",)
)
#: Rows that are already flat and are loaded unchanged.
PASSTHROUGH = FeedRules(array_columns=(), flattens=False)

BUILT_IN_TRANSFORMS = {"analytics": ANALYTICS, "reader": READER, "email": EMAIL}


def resolve(transform: str | Transform) -> Transform:
    """Look up a built-in transform by name, or return a callable unchanged."""
    if callable(transform):
        return transform
    if transform not in BUILT_IN_TRANSFORMS:
        raise ValueError(
            f"unknown transform {transform!r}; built in are {sorted(BUILT_IN_TRANSFORMS)}"
        )
    return BUILT_IN_TRANSFORMS[transform]


def apply_transforms(df: DataFrame, transforms: Iterable[str | Transform]) -> DataFrame:
    """Apply transforms in order, each given as a built-in name or a callable."""
    for transform in transforms:
        df = df.transform(resolve(transform))
    return df
