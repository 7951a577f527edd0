"""Write-ahead journal for detecting and recovering interrupted table rewrites."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from barhouse.sources import storage


@dataclass(frozen=True)
class JournalEntry:
    """A table rewrite by `job`, staged in `folder`. Recovery ignores it until it is opened."""

    spark: SparkSession
    folder: str
    job: str

    def open(self) -> None:
        """Mark staging as complete, after which the table may be modified."""
        storage.make_dirs(self.spark, f"{self.folder}/opened")

    def close(self) -> None:
        """Mark the rewrite as committed to the table."""
        storage.make_dirs(self.spark, f"{self.folder}/closed")


@dataclass(frozen=True)
class Journal:
    """Journal entries stored under `path` as `<number>-<job>`. Only the latest can be open."""

    spark: SparkSession
    path: str

    def new_entry(self, job: str) -> JournalEntry:
        """Return a new entry with the next sequence number."""
        seq_num, _ = self._last()
        return JournalEntry(self.spark, f"{self.path}/{seq_num + 1}-{job}", job)

    def unfinished(self) -> JournalEntry | None:
        """Return the entry that was opened but not closed, if any."""
        seq_num, job = self._last()
        entry_dir = f"{self.path}/{seq_num}-{job}"
        is_opened, is_closed = (
            storage.exists(self.spark, f"{entry_dir}/{marker}")
            for marker in ("opened", "closed")
        )
        return (
            JournalEntry(self.spark, entry_dir, job)
            if is_opened and not is_closed
            else None
        )

    def _last(self) -> tuple[int, str]:
        entry_dirs = storage.glob(self.spark, f"{self.path}/[0-9]*-*")
        name_parts = (
            entry_dir.rpartition("/")[2].split("-", 1) for entry_dir in entry_dirs
        )
        return max(
            ((int(seq_num), job) for seq_num, job in name_parts), default=(0, "")
        )
