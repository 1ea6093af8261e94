"""Folder utilities for shared cluster storage on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from farelake.session import WRITE_SETTINGS, scoped_settings

_HIDDEN_NAME_PATTERN = re.compile(r"[.].*|_[^=]*")


def generate_unique_id() -> str:
    """Generate a random ID that keeps folder and database names unique across runs."""
    return uuid.uuid4().hex[:16]


class Folder:
    """Lists, moves and creates small entries under a base path. Row data always goes via Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI (with scheme and authority) for non-Spark readers."""
        qualified = self._files.makeQualified(self._to_path(self.path))
        return qualified.toUri().toASCIIString().replace(":///", ":/", 1)

    def has(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._to_path(self / name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names visible to Spark in this folder or `subfolder`."""
        if not self.has(subfolder):
            return []
        entries = self._files.listStatus(self._to_path(self / subfolder))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(
            name for name in names if not _HIDDEN_NAME_PATTERN.fullmatch(name)
        )

    def size(self, subfolder: str = "") -> int:
        """Return the total size in bytes of this folder or `subfolder`."""
        return self._files.getContentSummary(
            self._to_path(self / subfolder)
        ).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._to_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically, raising `FileExistsError` if it already exists."""
        temp_name = f"_draft-{generate_unique_id()}"
        stream = self._files.create(self._to_path(self / temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            self.move(temp_name, name)
        except FileExistsError:
            self._files.delete(self._to_path(self / temp_name), False)
            raise

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, raising `FileExistsError` if the target exists."""
        source = self._to_path(self / name)
        target = self._to_path(self / new_name)
        if not self._files.exists(target):
            self._files.mkdirs(target.getParent())
            if self._files.rename(source, target):
                return
        if self._files.exists(target):
            raise FileExistsError(self / new_name)
        raise OSError(f"cannot move {self / name} to {self / new_name}")


class OwnedFolder(Folder):
    """A uniquely named folder that the current run owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.id = generate_unique_id()
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}{self.id}")

    def discard(self, subfolder: str = "") -> None:
        """Recursively delete this folder or `subfolder`."""
        if ".." in subfolder.split("/"):
            raise ValueError(f"{subfolder} is not a subfolder")
        self._files.delete(self._to_path(self / subfolder), True)

    def __enter__(self):
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


class ScratchSpace(OwnedFolder):
    """Temporary storage for one job under the shared checkpoint directory.

    Use it as a context manager when nothing reads from it after the `with` block exits.
    """

    def __init__(self, spark: SparkSession, purpose: str, parent: str | None = None):
        super().__init__(
            spark, parent or get_checkpoint_root(spark), f"farelake-{purpose}-"
        )
        self._last_pass: ScratchSpace | None = None

    def keep(
        self, df: DataFrame, settings: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Checkpoint `df` to Parquet, applying any extra SQL `settings`, and read it back.

        This truncates lineage in a way that survives executor loss. It also gives Spark accurate
        size statistics: a later join broadcasts the result only if it is below the session's
        threshold, and otherwise uses a shuffle join whose skewed partitions AQE can split.
        """
        path = self / generate_unique_id()
        spark = df.sparkSession
        with scoped_settings(spark, {**WRITE_SETTINGS, **(settings or {})}):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def keep_pass(
        self, df: DataFrame, settings: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Checkpoint one iteration with `keep`, then delete the previous iteration's checkpoint."""
        previous_pass, self._last_pass = self._last_pass, ScratchSpace(
            self.spark, "pass", self.path
        )
        checkpointed = self._last_pass.keep(df, settings)
        if previous_pass:
            previous_pass.discard()
        return checkpointed


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))
    return sc.getCheckpointDir()
