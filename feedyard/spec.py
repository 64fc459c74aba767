"""Feed specs: what a landing file holds and what the typed table looks like.

A spec is plain data. ``fields`` come from the feed-field table (one row per
output column, in position order); the landing layout (folder, cleanup
policy, CSV dialect) is deployment configuration with defaults for the
three finance feeds.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """One output column: CSV source field (None for load stamps), target name and type."""

    position: int
    source: str | None
    target: str
    type: str


@dataclass(frozen=True)
class FeedSpec:
    """A feed: its typed columns plus where its files land and what happens to them."""

    name: str
    fields: tuple[Field, ...]
    landing: str
    cleanup: str = "archive"  # "archive", "delete" or "keep"
    archive: str = "inbound/processed/"
    multiline: bool = False
    csv_options: dict = field(default_factory=dict)
    # With ``multiline``: find the files that really hold a quoted line break
    # with a splittable text pass, and parse only those whole.
    probe_line_breaks: bool = True

    @property
    def file_column(self) -> str:
        """Lineage column holding the source file key."""
        for f in self.fields:
            if f.source is None and f.type == "string":
                return f.target
        return "load_file"

    @property
    def time_column(self) -> str:
        """Lineage column holding the load time."""
        for f in self.fields:
            if f.source is None and f.type == "timestamp":
                return f.target
        return "load_datetime"

    @property
    def mapped(self) -> tuple[Field, ...]:
        """Fields that come from the CSV."""
        return tuple(f for f in self.fields if f.source is not None)

    @property
    def source_fields(self) -> list[str]:
        return [f.source for f in self.mapped]

    @property
    def columns(self) -> list[str]:
        return [f.target for f in self.fields]

    def ddl(self) -> str:
        """Target table schema as DDL text."""
        return ", ".join(f"`{f.target}` {f.type}" for f in self.fields)

    def with_fields(self, fields) -> "FeedSpec":
        return replace(self, fields=tuple(fields))


# Landing layout of the three finance feeds: landing folder, cleanup policy,
# and whether quoted values may span lines.
DEFAULT_LAYOUTS = {
    "checks": dict(landing="inbound/checks/", cleanup="archive", multiline=True),
    "payments": dict(landing="inbound/payments/", cleanup="archive", multiline=True),
    "subledger": dict(landing="gl/subledger/", cleanup="delete", multiline=True),
}
ARCHIVE_FOLDER = "inbound/processed/"
FEEDS = ("checks", "payments", "subledger")


def fields_by_feed(feed_fields: DataFrame) -> dict[str, tuple[Field, ...]]:
    """Every feed's fields from the feed-field table, read to the driver in one pass.

    The table is configuration (a few dozen rows per feed that do not grow with
    the data). Copies of a row collapse; a feed with two columns of one target
    name is refused.
    """
    rows = feed_fields.select("feed", "position", "source_field", "target_column", "target_type").distinct().collect()
    seen: dict[str, dict[int, Field]] = {}
    for r in sorted(rows, key=lambda r: (r["feed"], int(r["position"]))):
        seen.setdefault(r["feed"], {}).setdefault(int(r["position"]), Field(int(r["position"]), r["source_field"], r["target_column"], r["target_type"]))
    out = {}
    for feed, by_pos in seen.items():
        fields = tuple(by_pos[p] for p in sorted(by_pos))
        targets = [f.target for f in fields]
        if len(set(targets)) != len(targets):
            raise ValueError(f"feed {feed}: duplicate target columns in spec")
        out[feed] = fields
    return out


def fields_from_table(feed_fields: DataFrame, feed: str) -> tuple[Field, ...]:
    """One feed's fields from the feed-field table, in position order."""
    return fields_by_feed(feed_fields.where(F.col("feed") == feed)).get(feed, ())


def feed_spec(feed_fields: DataFrame, feed: str, **overrides) -> FeedSpec:
    """Spec for ``feed`` from the feed-field table plus its landing layout."""
    layout = dict(DEFAULT_LAYOUTS.get(feed, {}))
    layout.update(overrides)
    if "landing" not in layout:
        raise ValueError(f"no landing folder known for feed {feed}")
    return FeedSpec(name=feed, fields=fields_from_table(feed_fields, feed), archive=layout.pop("archive", ARCHIVE_FOLDER), **layout)


def all_specs(feed_fields: DataFrame) -> dict[str, FeedSpec]:
    """Specs of the three finance feeds from the feed-field table (read once)."""
    by_feed = fields_by_feed(feed_fields.where(F.col("feed").isin(list(FEEDS))))
    specs = {}
    for f in FEEDS:
        layout = dict(DEFAULT_LAYOUTS[f])
        specs[f] = FeedSpec(name=f, fields=by_feed.get(f, ()), archive=layout.pop("archive", ARCHIVE_FOLDER), **layout)
    return specs
