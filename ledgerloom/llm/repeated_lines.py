"""Remove blocks of lines that other documents have already.

Every two neighbouring lines of a text are one pair, blank lines between them
included.  Of the pairs that are found again, the first one stays and the lines of
the others go, after their bytes have been compared with it.  A block of any length
that stood before is made of such pairs, and so goes as a whole, wherever it
begins.  The first occurrence of a line always stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ledgerloom.llm import textbytes as tb
from ledgerloom.llm.scratch import Scratch, join_sized

_KEY = ["doc_a", "doc_b"]
Batches = Iterator[pa.RecordBatch]


def _pairs(batches: Batches) -> Batches:
    """The pairs of neighbouring lines: where each lies and a fingerprint of its bytes."""
    for batch in batches:
        for part in tb.slices(batch["text"]):
            if not len(part.data):
                continue
            last = part.data == ord("\n")
            ends = part.offsets[1:][np.diff(part.offsets) > 0]
            last[ends - 1] = True
            stops = np.flatnonzero(last) + 1
            starts = np.append(0, stops[:-1])
            filled = np.append(0, np.cumsum(~tb.IS_SPACE[part.data]))
            some = filled[stops] > filled[starts]
            starts, stops = starts[some], stops[some]
            stops = stops - (part.data[stops - 1] == ord("\n"))  # a text's last line may lack the line end
            text = np.searchsorted(part.offsets, starts, "right") - 1
            pair = np.flatnonzero(text[1:] == text[:-1])
            a, b, text = starts[pair], stops[pair + 1], text[pair]
            columns = [batch[k].take(pa.array(part.first + text)) for k in ("id", *_KEY)]
            begin = part.offsets[text]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(tb.RollingHash(part.data).ranges(a, b).view(np.int64)), pa.array(a - begin), pa.array(b - begin)], ["id", *_KEY, "pair", "lo", "hi"])


def _bytes(batches: Batches) -> Batches:
    for batch in batches:
        for k in range(len(batch)):
            data, rows = batch["text"][k].as_buffer().to_pybytes(), batch["rows"][k].values
            cells = [data[a:b] for a, b in zip(rows.field("lo").to_pylist(), rows.field("hi").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*rows.flatten(), pa.array(cells, pa.binary())], ["id", *_KEY, "pair", "lo", "hi", "bytes"])


def _cut(batches: Batches) -> Batches:
    for batch in batches:
        texts, blocks = [], []
        for text, spans in zip(batch["_text"], batch["_spans"], strict=True):
            if spans.is_valid:
                data, kept, at, n = text.as_buffer().to_pybytes(), [], 0, 0
                for s in sorted(spans.as_py(), key=lambda s: s["lo"]):
                    if s["lo"] > at or not n:
                        kept.append(data[at : s["lo"]])
                        n += 1
                    at = s["hi"] + (data[s["hi"] : s["hi"] + 1] == b"\n")
                text = b"".join([*kept, data[at:]]).decode()
                if not data.endswith(b"\n"):
                    text = text.removesuffix("\n")
            else:
                text, n = text.as_py(), 0
            texts.append(text)
            blocks.append(n)
        yield pa.RecordBatch.from_arrays([batch["_row"], pa.array(texts, pa.string()), pa.array(blocks, pa.int32())], ["_row", "_text", "_n"])


def remove_repeated_lines(docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` without the blocks of two lines or more that occur before, by id and then by place.

    All rows and columns stay; ``text_col`` loses the repeated lines, and
    ``count_col``, if named, is added with the number of blocks removed.  Null
    texts stay null.  Rows that share both id and text are one document, and
    rows with a null id come first.  Repeated single lines stay,
    and so does a repeat that overlaps its first occurrence.  Blank lines don't count as lines.
    """
    text, given = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    key = {"doc_a": F.xxhash64(given, text), "doc_b": F.xxhash64(F.lit(1), given, text)}
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), *(c.alias(k) for k, c in key.items()))
    columns = f"id {texts.schema['id'].dataType.simpleString()}, doc_a bigint, doc_b bigint, pair bigint, lo bigint, hi bigint"
    pairs = scratch.write(texts.mapInArrow(_pairs, columns), "pairs")
    place = F.struct("id", *_KEY, "lo")
    again = pairs.groupBy("pair").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    again = scratch.write(again.select("pair", "first"), "again")
    by_text = pairs.join(again.select("pair"), "pair").distinct().groupBy(*_KEY).agg(F.collect_list(F.struct("id", *_KEY, "pair", "lo", "hi")).alias("rows"))
    by_text = scratch.write(by_text, "by_text")
    found = join_sized(texts.drop("id"), by_text, _KEY, "inner", 32 + 64 * F.size("rows"))
    found = scratch.write(found.select("text", "rows").mapInArrow(_bytes, f"{columns}, bytes binary").distinct(), "found")
    firsts = found.join(again, "pair").where(place == F.col("first")).select("pair", "first", F.col("bytes").alias("first_bytes"), F.col("hi").alias("first_hi"))
    overlaps = (F.col("doc_a") == F.col("first.doc_a")) & (F.col("doc_b") == F.col("first.doc_b")) & (F.col("lo") < F.col("first_hi"))  # the first one itself does
    spans = found.join(firsts, "pair").where(~overlaps & (F.col("bytes") == F.col("first_bytes")))
    spans = scratch.write(spans.groupBy(*_KEY).agg(F.collect_list(F.struct("lo", "hi")).alias("_spans")), "spans")
    scratch.drop("pairs", "again", "by_text", "found")

    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), F.col(text_col).alias("_text"), *(c.alias(k) for k, c in key.items()))
    whole = join_sized(whole, spans, _KEY, "left", 32 + 24 * F.size("_spans")).select("_row", "_text", "_spans")
    cut = whole.mapInArrow(_cut, StructType([whole.schema["_row"], StructField("_text", StringType()), StructField("_n", IntegerType())]))
    out = [F.col("_text").alias(c) if c == text_col else F.col("_row").getField(c).alias(c) for c in docs.columns]
    return cut.select(*out, *([F.col("_n").alias(count_col)] if count_col else []))
