"""Steps that the text operators share.

Texts reach Python as Arrow batches of UTF-8 bytes. A batch is cut into slices
of a few megabytes first, so memory does not depend on how long texts are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakelayers.sources import fs

SLICE_BYTES = 4 << 20
#: Where :func:`written` has put the rows it returned.
FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
TEXT = "text to analyse"
#: Maps A-Z to a-z, keeps digits, a-z and bytes of longer characters, and turns the rest into spaces.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: bytes) -> list[bytes]:
    """The matches of ``WORD`` in a text, in lower case."""
    return text.translate(FOLDED).split()


def fold(id_column: str, folds: int = 5) -> Column:
    """A row's fold, from 0: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % folds


def give_back() -> None:
    """Return memory that is free to the system, as Spark keeps Python workers for later tasks."""
    import ctypes

    import pyarrow as pa

    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches, size: int = SLICE_BYTES):
    """The batches in slices of about ``size`` bytes, at least one row each."""
    give_back()
    for batch in batches:
        step = max(1, int(batch.num_rows * size / max(size, batch.nbytes)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)
        batch = None
        give_back()


def as_bytes(column) -> list[bytes]:
    """A string column's texts in UTF-8; a null is an empty text."""
    import pyarrow as pa

    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


def map_texts(
    docs: DataFrame,
    keep: Sequence[str],
    text_column: str,
    make_analyser: Callable[[], Callable[[list[bytes]], list]],
    fields: Sequence[StructField],
    also: Sequence[str] = (),
) -> DataFrame:
    """The columns ``keep``, then what an analyser returns for each text.

    ``make_analyser`` runs once in each task; the function it returns takes a
    list of texts, then a list of values for each column named in ``also``, and
    returns one list of values for each of ``fields``. A kept column whose name
    is also in ``fields`` is replaced by the new one.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in keep if c.lower() not in new]
    schema = StructType([docs.schema[c] for c in kept] + list(fields))

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        analyse = make_analyser()
        for part in slices(batches):
            columns = [part.column(i) for i in range(len(kept))]
            more = [part.column(i).to_pylist() for i in range(len(kept) + 1, part.num_columns)]
            made = analyse(as_bytes(part.column(len(kept))), *more)
            columns += [pa.array(v, type=arrow.field(len(kept) + i).type) for i, v in enumerate(made)]
            yield pa.RecordBatch.from_arrays(columns, names=arrow.names)
        analyse = columns = more = made = part = None
        give_back()

    inputs = [F.col(c).alias(f"{TEXT}, with {c}") for c in also]
    return docs.select(*kept, F.col(text_column).alias(TEXT), *inputs).mapInArrow(run, schema)


def sampled(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer.

    Rows are chosen by a hash of their values, so a rerun picks the same ones.
    Rows without a label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count()
    share = F.broadcast(counts.select(F.col(label).alias("of label"), (per_label / F.col("count")).alias("share")))
    place = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 20)) / (1 << 20)
    return rows.join(share, F.col(label) == F.col("of label")).where(place < F.col("share")).select(*rows.columns)


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared checkpoint folder.

    Later steps read the copy, so neither a second use nor a lost executor
    computes it again. ``spark.cleaner.referenceTracking.cleanCheckpoints``
    lets Spark remove copies that are no longer in use.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(fs.scratch_root(df.sparkSession))
    return df.checkpoint()


def step_folder(spark: SparkSession) -> str:
    """A fresh shared folder for a step's rows, which goes when the session's JVM ends."""
    folder = fs.new_scratch_folder(spark, "text-step")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return folder


def written(df: DataFrame) -> DataFrame:
    """Like :func:`stored`, but as compressed Parquet, for many rows."""
    folder = step_folder(df.sparkSession)
    df.write.parquet(folder)
    rows = df.sparkSession.read.parquet(folder)
    FOLDERS[rows] = folder
    return rows


def discard(rows: DataFrame) -> None:
    """Remove the copy that :func:`written` made and returned, once nothing reads it any more."""
    fs.delete_own(rows.sparkSession, FOLDERS.pop(rows))
