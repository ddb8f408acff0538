"""Configuration text as lines, and packed for the way between tasks."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most of a sample that packing can refer back to.
SAMPLE_BYTES = 32_768


def all_lines(text: Column) -> Column:
    """Every line, with repeats and empty ones: split at line feeds, one trailing carriage return removed.

    There is an empty line more at the end.
    """
    return F.split(F.replace(F.concat(text, F.lit("\n")), F.lit("\r\n"), F.lit("\n")), "\n", -1)


def config_lines(text: Column) -> Column:
    """Distinct non-empty lines of :func:`all_lines`.

    Lines otherwise compare exactly (case and spaces matter).
    """
    return F.array_remove(F.array_distinct(all_lines(text)), "")


def text_sample(df: DataFrame, text: str) -> bytes:
    """The start of a few texts. It only decides how small :func:`packer` makes texts, never what they hold."""
    few = df.filter(F.col(text).isNotNull()).select(F.substring(text, 1, SAMPLE_BYTES // 4).cast("binary")).limit(32).collect()
    return b"\n".join(bytes(r[0]) for r in few)[:SAMPLE_BYTES]


def packer(sample: bytes) -> Callable[[Column], Column]:
    """Compress each text by itself, as bytes. What it has in common with the sample takes almost no room."""

    @F.arrow_udf("binary")
    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        start = zlib.compressobj(wbits=-15, zdict=sample)

        def packed(text: bytes) -> bytes:
            one = start.copy()
            return one.compress(text) + one.flush()

        for texts in batches:
            yield pa.array([None if t is None else packed(t) for t in texts.to_pylist()], pa.binary())

    return lambda text: pack(text.cast("binary"))


def packed_line_diff(sample: bytes) -> Callable[[Column, Column], Column]:
    """Compare two texts that :func:`packer` packed with the same sample: a struct of the distinct non-empty
    lines only in the first (``added``) and only in the second (``removed``), sorted by code point.

    Lines are those of :func:`all_lines`. Without a second text, the struct is null.
    """
    both = pa.struct([("added", pa.list_(pa.binary())), ("removed", pa.list_(pa.binary()))])

    @F.arrow_udf("added array<binary>, removed array<binary>")
    def diff(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        start = zlib.decompressobj(wbits=-15, zdict=sample)

        @lru_cache(maxsize=2)  # in a sequence, each text is the next one's earlier text
        def lines(packed: bytes) -> set[bytes]:
            text = start.copy().decompress(packed)
            return set((text + b"\n").replace(b"\r\n", b"\n").split(b"\n")) - {b""}

        def compared(now: bytes, before: bytes | None) -> dict[str, list[bytes]] | None:
            if before is None:
                return None
            old, new = lines(before), lines(now)
            return {"added": sorted(new - old), "removed": sorted(old - new)}

        for now, before in batches:
            yield pa.array(map(compared, now.to_pylist(), before.to_pylist()), both)

    return lambda now, before: diff(now, before).cast("struct<added: array<string>, removed: array<string>>")
