"""Where clean tables, documents and model outputs are written and read back.

Every write goes to a folder of its own, and readers see it only once it is whole: an empty marker
file beside the folder then names it as the current one. A stop while writing leaves what was there,
and whoever still reads an earlier version can finish. Folders live below the session's checkpoint
root, a shared location every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordersight.session import store_root

_MARKER = ".current"


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_input(cls, spark: SparkSession, raw_dir: str, name: str = "main") -> "Store":
        """The store that belongs to one raw input folder."""
        return cls(spark, f"{store_root(spark, raw_dir)}/{name}")

    def path(self, name: str) -> str:
        """The folder of what is kept under a name, for writers that manage its content themselves."""
        return f"{self.root}/{name}"

    def _folder(self, name: str) -> str:
        return f"{self.root}/versions/{name}"

    def _hadoop(self, path: str):
        """The file system that holds ``path``, and the path as it takes it."""
        at = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return at.getFileSystem(self.spark._jsc.hadoopConfiguration()), at

    def versions(self, name: str) -> list[str]:
        """Folders of all whole versions, the current one last. Older ones stay until someone deletes them."""
        fs, at = self._hadoop(self._folder(name))
        if not fs.exists(at):
            return []
        names = sorted(f.getPath().getName() for f in fs.listStatus(at))
        return [f"{self._folder(name)}/{n.removesuffix(_MARKER)}" for n in names if n.endswith(_MARKER)]

    def current(self, name: str) -> str:
        """The folder to read: that of the current version, or the plain one if its writer manages it."""
        return (self.versions(name) or [self.path(name)])[-1]

    def stage(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as Parquet to a new version folder, which nobody reads yet, and return the folder."""
        earlier = self.versions(name)
        number = int(earlier[-1].rpartition("/v")[2].split("-")[0]) + 1 if earlier else 1
        folder = f"{self._folder(name)}/v{number:09d}-{uuid.uuid4().hex[:8]}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        return folder

    def publish(self, folder: str) -> None:
        """Make a staged version the current one."""
        fs, marker = self._hadoop(folder + _MARKER)
        fs.create(marker, False).close()

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new current version and read it back."""
        self.publish(self.stage(df, name, partition_by))
        return self.read(name)

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.current(name))

    def partitions(self, name: str, column: str) -> dict[str, str]:
        """The folder to read for each value of a partition column: that of the last version that has the value.

        Writers that replace some partitions at a time write only those to a new version.
        """
        found = {}
        for version in self.versions(name):
            fs, at = self._hadoop(version)
            folders = (f.getPath().getName() for f in fs.listStatus(at) if f.isDirectory())
            found |= {f.removeprefix(f"{column}="): f"{version}/{f}" for f in folders if f.startswith(f"{column}=")}
        return found

    def exists(self, name: str) -> bool:
        """Whether a whole version has been published under a name."""
        return bool(self.versions(name))
