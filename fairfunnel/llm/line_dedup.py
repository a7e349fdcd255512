"""Deduplicate lines across documents using an incrementally built index.

The index is a list of *runs*: Parquet tables of line hashes, bucketed and sorted by hash. Each batch is
sort-merge anti-joined with the runs, without shuffling them, and the remaining rows become a new level-0
run. When a level reaches ``fanout`` runs, they are compacted into one run on the next level, so both the
run count and the write amplification grow logarithmically with the number of batches.

For each hash, a run stores ``holders``: the highest ``min_docs`` ids of the documents containing the line.
These determine whether the line is common and which document keeps it. Merging them is order-independent
and idempotent, so batches may arrive in any order, and an interrupted batch or compaction can be retried.
"""

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    dense_rank,
    desc,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from fairfunnel.llm.execution import (
    checkpoint,
    releasing_shuffles,
    sanitize_text,
    with_text,
    wrapped,
)
from fairfunnel.llm.words import WHITESPACE
from fairfunnel.plans.frames import literal_frame, union_all
from fairfunnel.plans.skew import skew_join, get_shuffle_partitions
from fairfunnel.sources.filesystem import Location
from fairfunnel.sources.scratch import scratch_folder

_RUN_SCHEMA = "hash binary, holders array<long>"


@dataclass(frozen=True)
class LineRule:
    """Deduplicate lines whose key has at least ``min_length`` code points and is in at least ``min_docs`` documents."""

    min_length: int = 20
    min_docs: int = 3


@dataclass(frozen=True)
class _Run:
    level: int
    location: Location
    rows: DataFrame
    written_here: bool


class LineIndex:
    """A line hash index stored as runs in a folder. To resume, reopen it with the same rule and ``n_buckets``.

    Runs written by an earlier session are never deleted; compaction only marks them as superseded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n_buckets: int,
        rule: LineRule = LineRule(),
        fanout: int = 3,
    ):
        if fanout < 2 or rule.min_docs < 2:
            raise ValueError("fanout and min_docs must be at least 2")
        self.spark = spark
        self.n_buckets = n_buckets
        self.rule = rule
        self.fanout = fanout
        self._folder = Location(spark, path)
        settings = f"{rule} in {n_buckets} buckets"
        settings_file = self._folder / "_settings"
        if not settings_file.exists():
            settings_file.write_text(settings)
        if settings_file.read_text() != settings:
            raise ValueError(f"{path} was built with {settings_file.read_text()}")
        locations = (self._folder / name for name in self._folder.names())
        active_runs = (
            run
            for run in locations
            if (run / "_complete").exists() and not (run / "_superseded").exists()
        )
        self.runs = [self._open(run, written_here=False) for run in active_runs]

    def add(self, docs: DataFrame) -> None:
        """Index the lines of a batch of documents."""
        self.add_lines(hash_lines(docs, self.rule))

    def add_lines(self, lines: DataFrame) -> None:
        """Index a batch from ``hash_lines``, skipping lines already common in a run whose keeper would not change."""
        new_entries = self._highest_holders(lines)
        for run in self.runs:
            common = run.rows.filter(size("holders") == self.rule.min_docs).toDF(
                "known", "known_holders"
            )
            is_redundant = expr("hash = known AND holders[0] <= known_holders[0]")
            new_entries = new_entries.join(
                common.hint("merge"), is_redundant, "left_anti"
            )
        self._write(new_entries, level=0)
        self._compact()

    def common_lines(self) -> DataFrame:
        """Return the ``hash`` and ``keeper`` document id of each line found in at least ``min_docs`` documents."""
        merged = (
            self._merged(self.runs)
            if self.runs
            else literal_frame(self.spark, [], _RUN_SCHEMA)
        )
        return merged.filter(size("holders") == self.rule.min_docs).select(
            "hash", col("holders")[0].alias("keeper")
        )

    def strip(self, docs: DataFrame) -> DataFrame:
        """Remove each line that is common in the batches indexed so far from every document except its keeper."""
        return _rewrite_documents(
            _with_kept_text(
                docs,
                _find_lines_to_drop(hash_lines(docs, self.rule), self.common_lines()),
            ),
            docs,
        )

    def _highest_holders(self, lines: DataFrame) -> DataFrame:
        # Spark also applies the rank limit before the shuffle, so each task emits only a few rows per common line.
        rank = dense_rank().over(Window.partitionBy("hash").orderBy(desc("doc_id")))
        top_docs = lines.select("hash", "doc_id", rank.alias("rank")).filter(
            col("rank") <= self.rule.min_docs
        )
        return top_docs.groupBy("hash").agg(
            sort_array(collect_set("doc_id"), asc=False).alias("holders")
        )

    def _merged(self, runs: Sequence[_Run]) -> DataFrame:
        # Explode before the union: Spark 4.1 merges a union bucket by bucket only if it is not directly above
        # the scans. Directly above them, it would still skip the shuffle and leave duplicate rows for a hash.
        entries = union_all(
            run.rows.select("hash", explode("holders").alias("holder")) for run in runs
        )
        doc_ids = sort_array(collect_set("holder"), asc=False)
        return entries.groupBy("hash").agg(
            F.slice(doc_ids, 1, self.rule.min_docs).alias("holders")
        )

    def _compact(self) -> None:
        while full_levels := [
            level
            for level, n in Counter(run.level for run in self.runs).items()
            if n >= self.fanout
        ]:
            runs_to_merge = [run for run in self.runs if run.level == full_levels[0]]
            self._write(self._merged(runs_to_merge), full_levels[0] + 1)
            self.runs = [run for run in self.runs if run.level != full_levels[0]]
            for run in runs_to_merge:
                (run.location / "_superseded").write_text("")
                if run.written_here:
                    run.location.remove()

    def _write(self, df: DataFrame, level: int) -> None:
        name = f"line_run_{level}_{uuid4().hex}"
        location = self._folder / name
        writer = (
            df.repartition(self.n_buckets, "hash")
            .write.bucketBy(self.n_buckets, "hash")
            .sortBy("hash")
        )
        with releasing_shuffles(self.spark):
            writer.saveAsTable(name, format="parquet", path=location.uri)
        self.spark.sql(f"DROP TABLE {name}")
        (location / "_complete").write_text("")
        self.runs.append(self._open(location, written_here=True))

    def _open(self, location: Location, written_here: bool) -> _Run:
        """Load a run through a short-lived external table.

        Spark reads bucketing metadata only from its catalog. Dropping an external table leaves its files in place.
        """
        name = f"line_run_{uuid4().hex}"
        uri = location.uri.replace("'", r"\'")
        self.spark.sql(
            f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self.n_buckets} BUCKETS LOCATION '{uri}'"
        )
        try:
            return _Run(
                int(str(location).split("_")[-2]),
                location,
                self.spark.table(name),
                written_here,
            )
        finally:
            self.spark.sql(f"DROP TABLE {name}")


def hash_lines(docs: DataFrame, rule: LineRule) -> DataFrame:
    """Return one row per line that meets ``rule.min_length``, with a 128-bit ``hash`` of its key.

    The key is the line with leading and trailing ASCII whitespace trimmed and A-Z lowercased.
    """
    lines = docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("version"),
        split(sanitize_text(), "\n").alias("lines"),
    )
    trimmed = lines.select(
        "doc_id", "version", posexplode("lines").alias("line_no", "line")
    ).withColumn("line", btrim("line", lit(WHITESPACE.decode())))
    key = translate("line", string.ascii_uppercase, string.ascii_lowercase)
    eligible_lines = trimmed.filter(length("line") >= rule.min_length)
    return eligible_lines.select(
        "doc_id", "version", "line_no", unhex(md5(key)).alias("hash")
    )


def dedup_lines(
    docs: DataFrame, rule: LineRule = LineRule(), n_batches: int = 4
) -> DataFrame:
    """Return ``n_lines``, ``n_dropped`` and ``kept_text`` for each row, building a new index in ``n_batches`` batches.

    The highest ``doc_id`` containing a common line keeps all its occurrences of that line. A null or empty
    text counts as one empty line. Rows with the same id count as one document. Rows with a null id are
    neither counted nor modified.
    """
    return _run_line_dedup(docs, rule, n_batches).drop("doc")


def drop_common_lines(
    docs: DataFrame, rule: LineRule = LineRule(), n_batches: int = 4
) -> DataFrame:
    """Return all rows and columns of ``docs``, with the text deduplicated as in ``dedup_lines``."""
    return _rewrite_documents(_run_line_dedup(docs, rule, n_batches), docs)


def _run_line_dedup(docs: DataFrame, rule: LineRule, n_batches: int) -> DataFrame:
    spark = docs.sparkSession
    with scratch_folder(spark) as folder:
        batched = hash_lines(docs, rule).withColumn(
            "batch", pmod(F.hash("doc_id"), lit(n_batches))
        )
        lines = checkpoint(batched, folder, split_by=["batch"])
        index = LineIndex(
            spark, str(folder / "index"), get_shuffle_partitions(spark), rule
        )
        for batch in range(n_batches):
            index.add_lines(lines.filter(col("batch") == batch))
        return _with_kept_text(
            docs, checkpoint(_find_lines_to_drop(lines, index.common_lines()))
        )


def _find_lines_to_drop(lines: DataFrame, common_lines: DataFrame) -> DataFrame:
    """Return the line numbers to drop from each text. ``version`` distinguishes texts that share an id."""
    duplicates = skew_join(lines, common_lines, ["hash"], "inner").filter(
        "doc_id != keeper"
    )
    return duplicates.groupBy("doc_id", "version").agg(
        collect_set("line_no").alias("dropped")
    )


def _with_kept_text(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    versioned_docs = wrapped(docs).withColumn("version", xxhash64("doc.text"))
    # Never broadcast lines_to_drop: it grows with the corpus and is far larger in memory than on disk.
    joined = versioned_docs.join(
        lines_to_drop.hint("merge"), ["doc_id", "version"], "left"
    )
    return joined.withColumn("lines", split(sanitize_text("doc.text"), "\n")).select(
        "doc_id",
        "doc",
        size("lines").cast("long").alias("n_lines"),
        zeroifnull(array_size("dropped")).cast("long").alias("n_dropped"),
        _remove_lines(col("lines"), coalesce("dropped", array())).alias("kept_text"),
    )


def _remove_lines(lines: Column, dropped_indices: Column) -> Column:
    def join_kept_lines(line_array: Column) -> Column:
        kept_indices = array_except(
            sequence(lit(0), size(line_array) - 1), dropped_indices
        )
        return array_join(
            transform(kept_indices, lambda line_no: line_array[line_no]), "\n"
        )

    # Bind the lines to a lambda variable so the split runs once, even if Spark inlines this expression into a filter.
    return transform(array(lines), join_kept_lines)[0]


def _rewrite_documents(deduplicated: DataFrame, docs: DataFrame) -> DataFrame:
    updated_doc = with_text(col("doc"), col("kept_text"), docs.columns)
    return deduplicated.select(
        when(col("n_dropped") > 0, updated_doc).otherwise(col("doc")).alias("doc")
    ).select("doc.*")
