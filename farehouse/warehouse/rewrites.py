"""Crash-safe rewrites that read from and overwrite the same partitions.

Spark overwrites partitions one at a time, deleting each old directory before moving the new one in.
A crash in between would lose the rows needed to retry. The new rows are therefore written to a temporary
directory and recorded in a manifest before being moved into place. Recovery moves any remaining files.
"""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from farehouse.errors import TableStateError
from farehouse.sources import filesystem
from farehouse.warehouse.table import ParquetTable


class RewriteManager:
    """Manages a table's named rewrites, applying each exactly once."""

    def __init__(self, table: ParquetTable):
        self.table = table
        self.spark = table.spark
        self.folder = f"{table.path}/_rewrites"

    def run(
        self,
        name: str,
        df: DataFrame,
        stale_partitions: Collection[tuple] = (),
        gather: bool = True,
        **options: str,
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any ``stale_partitions`` that receive no rows.

        Pass ``gather=False`` if ``df`` is already clustered by partition. ``options`` go to the Parquet writer.
        """
        with filesystem.work_folder(
            self.spark, self.folder, keep_on_failure=True
        ) as temp_dir:
            temp_table = ParquetTable(
                self.spark, f"{temp_dir}/rows", self.table.partitions
            )
            temp_table.replace(temp_table.clustered(df) if gather else df, **options)
            manifest = {
                "work": temp_dir.rsplit("/", 1)[1],
                "outdated": list(stale_partitions),
            }
            filesystem.write_text(self.spark, f"{temp_dir}/note", json.dumps(manifest))
            filesystem.move(
                self.spark, f"{temp_dir}/note", f"{self.folder}/{name}.begun"
            )
            self.finish(name)

    def is_done(self, name: str) -> bool:
        return filesystem.exists(self.spark, f"{self.folder}/{name}.done")

    def finish(self, name: str) -> bool:
        """Complete the rewrite ``name`` if it is pending. Return whether it was ever started."""
        if self.is_done(name):
            return True
        manifest_json = filesystem.read_text(self.spark, f"{self.folder}/{name}.begun")
        if manifest_json is None:
            return False
        manifest = json.loads(manifest_json)
        source = f"{self.folder}/{manifest['work']}/rows"
        if "schema" in manifest:
            # Earlier releases wrote the rows unpartitioned.
            source = (
                self.spark.read.schema(StructType.fromJson(manifest["schema"]))
                .parquet(source)
                .drop("_file")
            )
        self.table.replace_partitions(source, manifest["outdated"])
        filesystem.write_text(self.spark, f"{self.folder}/{name}.done", "")
        return True

    def finish_all(self) -> None:
        for name in self._unfinished():
            self.finish(name)

    def require_finished(self) -> None:
        """Raise ``TableStateError`` if a rewrite is incomplete, since the table may be missing partitions."""
        if self._unfinished():
            raise TableStateError(
                f"a rewrite of {self.table.path} was interrupted; run its job again to finish it"
            )

    def _unfinished(self) -> set[str]:
        markers = set(filesystem.names(self.spark, self.folder))
        return {
            name
            for name in (marker.rsplit(".", 1)[0] for marker in markers)
            if f"{name}.done" not in markers
        }
