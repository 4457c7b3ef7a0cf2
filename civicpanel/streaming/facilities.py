"""Facility reports arriving as a stream or in batches.

Both merge into one stored table of the reports, of which the latest of every
facility and week is the current one. The table consists of a few parts. A batch
is added as a part of its own, as it came; when the oldest of the last few parts
is not much larger than the others together, they become one, without the reports
that others replace. So a row is rewritten only now and then, however many batches
come. Reading takes the latest report over the parts. Merging the same rows again
changes nothing, so a batch that is run again after a stop does no harm, and no
list of merged batches is needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from civicpanel.plans.hospital import CAPACITY, FACILITY_COLUMNS, facility_dedup, hospital_weekly_all_states, with_week
from civicpanel.sources.sinks import PartitionedVersions

MUCH_LARGER = 1.5
FEW = 3  # parts that stay apart whatever their sizes


class CurrentReports:
    """One current report per (hospital_pk, week); ``reports`` gives the columns' types."""

    def __init__(self, spark: SparkSession, root: str, reports: DataFrame):
        schema = with_week(reports).select(*FACILITY_COLUMNS).schema
        self.table = PartitionedVersions(spark, root, "part", schema)

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Merge raw facility rows; rows with unreadable weeks are not stored."""
        rows = with_week(batch).select(*FACILITY_COLUMNS)
        size = total = rows.count()
        if not size:
            return
        sizes, merged = self.table.manifest()["meta"].get("rows", {}), []
        newest = list(reversed(sizes))
        for i, part in enumerate(newest, 1):
            if i >= FEW and sizes[part] <= MUCH_LARGER * total:
                merged = newest[:i]
            total += sizes[part]
        if merged:
            rows = facility_dedup(self.table.read(merged).unionByName(rows))
        name = uuid.uuid4().hex
        kept = {part: n for part, n in sizes.items() if part not in merged}
        self.table.add(rows, name, merged, {"rows": kept | {name: size + sum(sizes[part] for part in merged)}})

    def read(self, columns: Sequence[str] = FACILITY_COLUMNS) -> DataFrame:
        """The current reports; naming the ``columns`` in use saves carrying the others."""
        return facility_dedup(self.table.read(), columns)

    def rollup(self, codes: DataFrame) -> DataFrame:
        """The national county-by-week roll-up of the current reports."""
        return hospital_weekly_all_states(self.read(["collection_week", "state", "fips_code", *CAPACITY]), codes)


def run_facility_stream(stream: DataFrame, store: CurrentReports, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Merge a stream of facility rows into ``store``.

    With ``once`` everything available is processed before this returns;
    otherwise the query goes on and the caller stops it.
    """
    writer = stream.writeStream.foreachBatch(store.merge).option("checkpointLocation", checkpoint)
    if not once:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
