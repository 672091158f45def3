"""Helpers for operators that read whole texts as Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes of text that a numpy step works on at once; one longer text forms a slice of its own.
SLICE_BYTES = 1 << 20
# Bytes of rows that Spark hands to Python at once. Its default of 64 MB is held several times over in each task.
BATCH_BYTES = 4 << 20


def word_table(is_word: Callable[[int], bool]) -> bytes:
    """A table for ``bytes.translate``: A-Z to lower case, bytes outside words to spaces."""
    return bytes((c + 32 if 65 <= c <= 90 else c) if is_word(c) else 32 for c in range(256))


# Words of ASCII letters, digits and any character outside ASCII.
ALNUM_WORDS = word_table(lambda c: c >= 128 or chr(c).isalnum())
# Words parted by ASCII white space alone.
SPACED_WORDS = word_table(lambda c: c != 32 and not 9 <= c <= 13)


def words_of(text: bytes, table: bytes) -> list[bytes]:
    """The words of a UTF-8 text. Control characters that ``bytes.split`` would cut at stay inside."""
    return [w for w in text.translate(table).split(b" ") if w]


def utf8(column: pa.Array) -> list[bytes]:
    """A string column's values as UTF-8; null reads as the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the texts of ``column`` add up to ``most`` bytes."""
    start = size = 0
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    for row, length in enumerate(lengths):
        if size and size + length > most:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    if start < len(lengths):
        yield batch.slice(start)


def small_batches(df: DataFrame) -> DataFrame:
    """The same table, after limiting the session's Arrow batches to ``BATCH_BYTES``."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


_kept: dict[object, object] = {}
_asked: set[object] = set()


def keep_in_worker(key: object, make: Callable[[], object]) -> object:
    """An object that later tasks in this worker process find again, until one there works on texts without it."""
    _asked.add(key)
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def task_function(make: Callable[[], Callable]) -> Callable:
    """What ``make`` returns, after letting go of kept objects that it did not ask for."""
    _asked.clear()
    compute = make()
    for key in _kept.keys() - _asked:
        del _kept[key]
    return compute


def map_texts(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], list]],
              fields: list[T.StructField], keep: list[str], text_col: str = "text",
              read: Sequence[str] = (), most: int = SLICE_BYTES) -> DataFrame:
    """Add computed columns to the kept ones, reading each text once.

    ``make`` runs once per task and returns the function from a slice of rows
    to one list or array per field. It also sees the columns in ``read``. A kept
    column that has the name of a computed one gives way to it. ``most`` bounds a slice's text in bytes.
    """
    new = {f.name for f in fields}
    keep = [c for c in keep if c not in new]
    schema = T.StructType([df.schema[c] for c in keep] + fields)
    types = [_arrow(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = task_function(make)
        for batch in batches:
            for part in slices(batch, text_col, most):
                made = [pa.array(v, t) for v, t in zip(compute(part), types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in keep] + made, names=[*keep, *(f.name for f in fields)])
        pa.default_memory_pool().release_unused()  # the worker process lives on

    return small_batches(df).select(*dict.fromkeys([*keep, text_col, *read])).mapInArrow(run, schema)


def _arrow(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def fold(id_col: str, folds: int) -> Column:
    """Fold number of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))
