"""Feed settings: which topic a feed ingests and how."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Payload readers an ingestion run accepts.
VALID_READERS = ("bytebuffer", "string")


class FeedError(ValueError):
    """A feed whose settings cannot be run."""


@dataclass(frozen=True)
class Feed:
    feed: str
    topic: str
    part_num: int
    reader: str
    delimiter: str
    skip: int
    output_base_dir: str
    converter: str | None
    max_rate_per_partition: int
    batch_seconds: int
    offset_reset: str

    @property
    def reader_ok(self) -> bool:
        return self.reader in VALID_READERS

    @property
    def starts_at(self) -> str:
        return "earliest" if self.offset_reset.strip().lower() == "smallest" else "latest"

    def rate_cap(self) -> int | None:
        """Records per partition per batch, None when uncapped."""
        if self.max_rate_per_partition <= 0:
            return None
        cap = int(self.max_rate_per_partition * self.batch_seconds)
        if cap < 1:
            raise FeedError(f"feed {self.feed}: a rate cap below one record per batch stalls the stream")
        return cap


def load_feed(feeds: DataFrame, feed: str) -> Feed:
    """One feed's settings; an unknown feed is an error."""
    rows = feeds.where(F.col("feed") == feed).collect()
    if not rows:
        raise FeedError(f"unknown feed {feed!r}")
    return Feed(**{k: rows[0][k] for k in Feed.__dataclass_fields__})


def load_feeds(feeds: DataFrame) -> list[Feed]:
    """All feeds' settings, ordered by name."""
    return [Feed(**{k: r[k] for k in Feed.__dataclass_fields__}) for r in feeds.orderBy("feed").collect()]
