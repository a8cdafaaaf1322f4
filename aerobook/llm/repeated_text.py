"""Removal of long passages that occur more than once in a corpus, by comparing ever longer stretches.

Only repeats of at least ``threshold`` bytes matter, so a position leaves as soon as the stretch that
starts there is unique, and the work ends when the stretch reaches the threshold. Stretches have 64-bit
names, paired with the name of the shorter one that was compared before; Spark groups equal pairs.

Neighbouring positions are ranked together. Window starts that share a content-defined anchor form a
block; all windows of a block have its middle in common, and the block as a whole is the union of its
windows. If the common part is unique in the corpus, no window of the block repeats; if the union
repeats, all of them do. Only blocks between these cases, at the edges of repeated passages, go on
with smaller blocks and so a longer common prefix: 73 bytes, then 193, then the whole window (for a
threshold of 200).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.llm.anchors import GRAM_DOUBLINGS, SPREAD, names, window_runs
from aerobook.llm.common import Workspace, arrow_schema, encoded, groups_of_bytes

BLOCK = 8  # window starts in a block of the second round
PAIR = ["prefix", "whole"]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             threshold: int = 200) -> DataFrame:
    """Cut every byte that lies in a string of ``threshold`` bytes which also starts anywhere else.

    Returns, per row, ``id_col``, kept (binary: the remaining bytes), n_bytes, n_removed and spans,
    the removed runs as byte offsets; cut_text holds what is left as text, without characters that were
    cut in two, and is null where nothing was removed. All occurrences go, the first too, and they may overlap. Two
    equal rows count as two texts. A null text is an empty one; texts shorter than the threshold stay
    as they are; an empty table gives an empty result.
    """
    least = SPREAD + (1 << GRAM_DOUBLINGS) - 1
    if threshold < least:
        raise ValueError(f"threshold must be at least {least} bytes")
    spark = docs.sparkSession
    work = Workspace(spark, "repeated_text")
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))

    runs = work.store(_window_runs(texts, threshold), "runs")
    heads = work.store(runs.groupBy("prefix").count().where("count > 1").select("prefix"), "heads")
    runs = work.store(runs.join(heads, "prefix", "left_semi"), "repeated_heads")
    work.drop("runs", "heads")
    repeated, unsettled = _settle(runs, ["text_key", "first", "last", "anchor"], work, "runs")
    spans = [repeated.select("text_key", F.col("first").alias("begin"), (F.col("last") + threshold).alias("end"))]

    edges = work.store(_with_surroundings(texts, unsettled, threshold), "edges")
    blocks = work.store(_blocks(edges, threshold), "blocks")
    repeated, unsettled = _settle(blocks, ["edge", "near"], work, "blocks")
    windows = _windows(edges, unsettled, threshold)
    several = work.store(windows.groupBy(PAIR).count().where("count > 1").select(PAIR), "repeated_windows")
    hits = (windows.join(several, PAIR, "left_semi")
            .select("edge", F.col("distance").alias("near"), F.col("distance").alias("far"))
            .unionByName(repeated.select("edge", "near", (F.col("near") + BLOCK - 1).alias("far"))))
    spans.append(hits.join(edges.select("edge", "text_key", "anchor"), "edge")
                 .select("text_key", (F.col("anchor") - F.col("far")).alias("begin"),
                         (F.col("anchor") - F.col("near") + threshold).alias("end")))
    merged = (spans[0].unionByName(spans[1]).groupBy("text_key")
              .agg(F.collect_set(F.struct("begin", "end")).alias("spans")))
    return _cut(texts, merged, id_col)


def _settle(rows: DataFrame, item: list[str], work: Workspace, name: str) -> tuple[DataFrame, DataFrame]:
    """One round of ranking: (rows whose whole string repeats, one row of each string left to refine).

    A prefix with several different wholes is refined; of each whole one row goes on, so that others
    can match a part of it.
    """
    kinds = work.store(rows.groupBy(PAIR).agg(F.count("*").alias("copies"), F.min(F.struct(*item)).alias("item")),
                       f"{name}_kinds")
    mixed = work.store(kinds.groupBy("prefix").count().where("count > 1").select("prefix"), f"{name}_mixed")
    several = kinds.where("copies > 1").select(PAIR)
    unsettled = kinds.join(mixed, "prefix", "left_semi").select("prefix", "item.*")
    return rows.join(several, PAIR, "left_semi"), unsettled


def _text_key(text: bytes) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(text), "big", signed=True)


def _window_runs(texts: DataFrame, threshold: int) -> DataFrame:
    """Per text and anchor: the window starts that share it, with the names of prefix and union."""
    ddl = "text_key long, first int, last int, anchor int, prefix long, whole long"
    schema = arrow_schema(texts.sparkSession, ddl)
    head = threshold - SPREAD + 1

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [x for x in encoded(batch.column(0)) if len(x) >= threshold]
            for i, j in groups_of_bytes(held):
                joined = b"".join(held[i:j])
                ends = np.cumsum([len(x) for x in held[i:j]])
                first, last, anchor = window_runs(np.frombuffer(joined, np.uint8), ends, threshold)
                text = np.searchsorted(ends, first, side="right")
                base = np.concatenate([[0], ends[:-1]])[text]
                keys = np.array([_text_key(x) for x in held[i:j]], np.int64)[text]
                view = memoryview(joined)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), *(pa.array((x - base).astype(np.int32)) for x in (first, last, anchor)),
                     pa.array(names(view, anchor.tolist(), (anchor + head).tolist())),
                     pa.array(names(view, first.tolist(), (last + threshold).tolist()))], schema=schema)

    return texts.select("text").mapInArrow(runs, ddl)


def _packed(texts: DataFrame, id_col: str) -> DataFrame:
    """Texts compressed for the shuffle, with the key of their content."""
    ddl = f"row_id {texts.schema[id_col].dataType.simpleString()}, text_key long, packed binary"
    schema = arrow_schema(texts.sparkSession, ddl)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            held = encoded(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(schema.field(0).type), pa.array([_text_key(x) for x in held], pa.int64()),
                 pa.array([squeeze(x) for x in held], pa.binary())], schema=schema)

    return texts.select(id_col, "text").mapInArrow(pack, ddl)


def _with_surroundings(texts: DataFrame, unsettled: DataFrame, threshold: int) -> DataFrame:
    """Unsettled runs with the text around their anchor: all windows that contain it."""
    id_col = texts.columns[0]
    wanted = unsettled.groupBy("text_key").agg(
        F.collect_list(F.struct("prefix", "first", "last", "anchor")).alias("runs"))
    ddl = ("text_key long, prefix long, first int, last int, anchor int, "
           "begin int, around binary")
    schema = arrow_schema(texts.sparkSession, ddl)

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for key, packed, runs in zip(*(c.to_pylist() for c in batch.columns)):
                text = expand(packed)
                for run in runs:
                    begin = max(0, run["anchor"] - SPREAD + 1)
                    out.append(run | {"text_key": key, "begin": begin,
                                      "around": text[begin:run["anchor"] + threshold]})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    one_each = _packed(texts, id_col).groupBy("text_key").agg(F.first("packed").alias("packed"))
    found = one_each.join(wanted, "text_key").select("text_key", "packed", "runs").mapInArrow(cut_out, ddl)
    return found.withColumn("edge", F.xxhash64("text_key", "anchor"))


def _name(begin: str, length: str, seed: str):
    """Name of ``length`` bytes of the text around an anchor, from ``begin`` of the whole text on."""
    return F.expr(f"xxhash64({seed}, substring(around, int({begin}) - begin + 1, int({length})))")


def _blocks(edges: DataFrame, threshold: int) -> DataFrame:
    """Blocks of window starts at fixed distances before the anchor, so that copies cut them alike.

    A block that reaches beyond its run is not counted as a whole, but always refined: the windows
    outside belong to the next anchor.
    """
    near = F.explode(F.expr(f"sequence(anchor - last - (anchor - last) % {BLOCK}, anchor - first, {BLOCK})"))
    begin = f"anchor - near - {BLOCK - 1}"
    inside = f"{begin} >= first AND anchor - near <= last"
    return edges.withColumn("near", near).select(
        "edge", "near", _name("anchor - near", f"{threshold - BLOCK + 1}", "prefix").alias("prefix"),
        F.when(F.expr(inside), _name(begin, f"{threshold + BLOCK - 1}", "prefix"))
        .otherwise(F.xxhash64("edge", "near")).alias("whole"))


def _windows(edges: DataFrame, unsettled: DataFrame, threshold: int) -> DataFrame:
    """Every single window of the unsettled blocks; its name is the whole of it."""
    each = F.explode(F.expr(f"sequence(near, near + {BLOCK - 1})"))
    return (unsettled.select("edge", "near")
            .join(edges.select("edge", "prefix", "first", "last", "anchor", "begin", "around"), "edge")
            .withColumn("distance", each)
            .where("anchor - distance BETWEEN first AND last")
            .select("edge", "distance", "prefix",
                    _name("anchor - distance", f"{threshold}", "1").alias("whole")))


def _cut(texts: DataFrame, merged: DataFrame, id_col: str) -> DataFrame:
    kind = texts.schema[id_col].dataType.simpleString()
    ddl = (f"`{id_col}` {kind}, kept binary, n_bytes long, n_removed long, "
           "spans array<struct<begin:int,end:int>>, cut_text string")
    schema = arrow_schema(texts.sparkSession, ddl)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            kept, sizes, removed, spans = [], [], [], []
            for packed, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text, runs, parts, at = expand(packed), [], [], 0
                for begin, end in sorted((x["begin"], x["end"]) for x in found or ()):
                    if runs and begin <= runs[-1]["end"]:
                        runs[-1]["end"] = max(end, runs[-1]["end"])
                    else:
                        runs.append({"begin": begin, "end": end})
                for run in runs:
                    parts.append(text[at:run["begin"]])
                    at = run["end"]
                kept.append(b"".join([*parts, text[at:]]))
                sizes.append(len(text))
                removed.append(len(text) - len(kept[-1]))
                spans.append(runs)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(spans, schema.field(4).type),
                 pa.array([x.decode(errors="ignore") if n else None for x, n in zip(kept, removed)], pa.string())], schema=schema)

    return (_packed(texts, id_col).join(merged, "text_key", "left").select("row_id", "packed", "spans")
            .mapInArrow(cut, ddl))
