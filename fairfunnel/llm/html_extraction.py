"""Extract the main text of web pages by removing boilerplate shared across pages of the same host.

Each page is parsed once into text blocks. A suffix array over all pages of a host finds long substrings repeated on
distinct pages; the blocks they cover form the host's template. The template slot with the most unique text across
all pages identifies the article region, and all unique text in that region is kept.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat_ws,
    inline,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    split,
    struct,
    xxhash64,
)

from fairfunnel.llm import html_template
from fairfunnel.llm.execution import checkpoint, map_texts, sanitize_text
from fairfunnel.llm.html_blocks import read_blocks
from fairfunnel.llm.html_template import BlockFeatures, SlotStats, TemplateRule
from fairfunnel.llm.suffix_array import repeated_stretches
from fairfunnel.plans.frames import union_all
from fairfunnel.plans.ranking import first_per_key
from fairfunnel.plans.skew import skew_join
from fairfunnel.sources.filesystem import Location
from fairfunnel.sources.scratch import scratch_folder

# Texts are joined to their block labels in this many passes. Each pass deletes its partition to free disk space.
_WAVES = 3

_HOST_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_PARSED_PAGE_TYPE = pa.struct(
    {"text": pa.string(), "marks": pa.list_(pa.int32()), "places": pa.string()}
)
_SLOT_STATS_TYPE = pa.list_(pa.struct(dict.fromkeys(SlotStats._fields, pa.int64())))


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return ``text`` (one block per line) and ``n_chars`` for each (``page_id``, ``url``, ``html``) row.

    Character references are decoded and whitespace within a block collapses to one space. Pages are never truncated,
    and null or empty pages yield empty text. Pages without a host are compared with each other, and a host's only
    page is classified by markup and layout alone. Pages of a host with identical blocks, including duplicate rows,
    count once and get the same text; if their markup differs, the version with the lowest hash is used. Other columns
    are ignored, and empty input returns an empty result.
    """
    with scratch_folder(pages.sparkSession) as folder:
        rows = _parse_pages(pages)
        parsed_path = folder / "parsed"
        rows.write.option("compression", "zstd").parquet(
            str(parsed_path), partitionBy="wave"
        )
        parsed = pages.sparkSession.read.schema(rows.schema).parquet(str(parsed_path))
        labels = checkpoint(
            _classify_blocks(
                _compute_page_stats(parsed.filter("text != ''"), rule, folder), rule
            ),
            folder,
        )

        def extract_partition(wave: int) -> DataFrame:
            wave_pages = parsed.filter(col("wave") == wave)
            wave_labels = labels.filter(pmod("page", lit(_WAVES)) == wave)
            lines = skew_join(
                wave_pages, wave_labels.hint("merge"), ["page"]
            ).withColumn("lines", split("text", "\n"))
            kept_lines = F.filter(
                arrays_zip("lines", "is_kept"), lambda line: line["is_kept"]
            )["lines"]
            texts = checkpoint(
                lines.select(
                    "page_id", "url", concat_ws("\n", kept_lines).alias("text")
                )
            )
            (parsed_path / f"wave={wave}").remove()
            return texts

        return union_all(map(extract_partition, range(_WAVES))).withColumn(
            "n_chars", length("text").cast("long")
        )


def _parse_html_batch(htmls: pa.Array) -> pa.Array:
    pages = []
    for blocks in map(read_blocks, htmls.to_pylist()):
        text = "\n".join(" ".join(block.words) for block in blocks)
        features_json = json.dumps(
            html_template.extract_block_features(blocks), separators=",:"
        )
        pages.append(
            (text, [block.element.slot >> 32 for block in blocks], features_json)
        )
    return pa.array(pages, _PARSED_PAGE_TYPE)


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse HTML into blocks. ``page`` hashes the host and block text; ``version`` also covers the block features."""
    host = xxhash64(
        lower(regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1))
    ).alias("host")
    blocks = map_texts(
        pages.sparkSession,
        _parse_html_batch,
        "struct<text string, marks array<int>, places string>",
        "html",
    )
    return (
        pages.select("page_id", "url", host, blocks.alias("blocks"))
        .select("page_id", "url", "host", "blocks.*")
        .withColumn("page", xxhash64("host", "text"))
        .withColumns(
            {
                "version": xxhash64("page", "places"),
                "wave": pmod("page", lit(_WAVES)).cast("int"),
            }
        )
    )


def _iter_block_features(batch: pa.RecordBatch) -> Iterator[list[BlockFeatures]]:
    return (
        [BlockFeatures(*values) for values in json.loads(page.as_py())]
        for page in batch["places"]
    )


def _compute_batch_stats(
    rule: TemplateRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        recurrences, slot_stats = [], []
        for features, spans in zip(
            _iter_block_features(batch), batch["stretches"], strict=True
        ):
            recurrences.append(
                html_template.count_recurrences(features, spans.as_py() or [], rule)
            )
            slot_stats.append(
                html_template.compute_slot_stats(features, recurrences[-1])
            )
        with_stats = batch.drop_columns("stretches").append_column(
            "tallies", pa.array(slot_stats, _SLOT_STATS_TYPE)
        )
        yield with_stats.append_column(
            "recurrences", pa.array(recurrences, pa.list_(pa.int64()))
        )


def _compute_page_stats(
    parsed: DataFrame, rule: TemplateRule, folder: Location
) -> DataFrame:
    """Return each distinct page with its host-wide block ``recurrences`` and its slot statistics (``tallies``)."""
    spans = collect_set(struct("block", "start", "n_pages")).alias("stretches")
    repeated_spans = (
        repeated_stretches(parsed, rule.min_tokens, folder).groupBy("page").agg(spans)
    )
    distinct_pages = first_per_key(parsed, ["page"], ["version"]).select(
        "page", "host", "places"
    )
    stats_fields = ", ".join(f"{name} long" for name in SlotStats._fields)
    schema = f"page long, host long, places string, tallies array<struct<{stats_fields}>>, recurrences array<long>"
    joined = distinct_pages.join(repeated_spans.hint("merge"), "page", "left")
    return checkpoint(
        joined.mapInArrow(partial(_compute_batch_stats, rule), schema), folder
    )


def _classify_batches(
    rule: TemplateRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep_masks = []
        for features, counts, totals in zip(
            _iter_block_features(batch),
            batch["recurrences"],
            batch["totals"],
            strict=True,
        ):
            host_stats = {stats["slot"]: SlotStats(**stats) for stats in totals.as_py()}
            article_indices = set(
                html_template.article(
                    features, counts.values.to_numpy().tolist(), host_stats, rule
                )
            )
            keep_masks.append([i in article_indices for i in range(len(features))])
        yield pa.record_batch(
            {
                "page": batch["page"],
                "is_kept": pa.array(keep_masks, pa.list_(pa.bool_())),
            }
        )


def _classify_blocks(page_stats: DataFrame, rule: TemplateRule) -> DataFrame:
    """Compute the per-block ``is_kept`` flags of each distinct page from host-level slot statistics."""
    slot_stats = page_stats.select("page", "host", inline("tallies"))
    totals = slot_stats.groupBy("host", "slot").agg(
        *(F.sum(name).alias(name) for name in SlotStats._fields[1:])
    )
    grouped = skew_join(
        slot_stats.select("page", "host", "slot"), totals, ["host", "slot"]
    ).groupBy("page")
    per_page = grouped.agg(collect_list(struct(*SlotStats._fields)).alias("totals"))
    with_totals = page_stats.join(per_page.hint("merge"), "page")
    return with_totals.drop("tallies").mapInArrow(
        partial(_classify_batches, rule), "page long, is_kept array<boolean>"
    )
