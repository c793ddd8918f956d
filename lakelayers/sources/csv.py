"""CSV sources: folder discovery, header checks and typed reads.

A raw landing folder holds CSV exports with a header line. Reading one works
on whole lines first and fields second:

1. **Discovery** lists the folder through Spark's binary-file source with
   only path, size and time selected (no content is read) and keeps the files
   directly in it whose names match ``*.csv`` exactly (case matters) and do
   not begin with ``_`` or ``.`` -- the files Spark's own file sources pick.
   Finding none is a ``FileNotFoundError``.
2. **Headers** are line 1 of each file. Only those first lines are fetched,
   one small read per file, so checking thousands of files costs no pass over
   their rows.
3. **Lines** are read by Spark's text source with ``\\n`` as the separator, so
   files are split across tasks like any large text input. A ``\\r`` before
   the ``\\n`` is dropped; blank lines and lines equal to the file's header
   are not data.
4. **Fields** come from ``from_csv`` (``"`` quotes a field within its line; an
   empty field is NULL; short rows are padded with NULL; surplus fields are
   dropped).
5. **Types** follow :mod:`lakelayers.functions.csv_types`. Inference is one
   aggregation grouped by file, so the same pass yields each file's own types,
   the folder's types and each file's row count.

Files whose headers differ can be matched by name (``by_name=True``): files
are grouped by header text, each group is parsed with its own names, and the
groups are combined by name with widened types.
"""

from __future__ import annotations

import csv as _pycsv
import dataclasses
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelayers.functions import csv_types
from lakelayers.sources import csv_records, fs

DEFAULT_PATTERN = "*.csv"
FILE_COLUMN = csv_records.FILE

# Reader settings for fields within one line: comma separated, '"' quotes a
# field and a doubled '"' inside quotes stands for one quote.
DEFAULT_FIELD_OPTIONS = {"sep": ",", "quote": '"', "escape": '"'}


@dataclasses.dataclass(frozen=True)
class CsvFile:
    """A CSV file chosen for a load."""

    entry: fs.FileEntry
    display_name: str  # path below the naming root, e.g. "yellow/a b.csv"
    header: str | None = None  # line 1, without its line break


def header_names(header: str | None, sep: str = ",", quote: str = '"') -> list[str]:
    """Column names from a header line.

    An empty name becomes ``_c<index>`` and names repeated without regard to
    case get their index appended (``a,A,,b`` gives ``a0, A1, _c2, b``), and
    underscores if another column has that name already.
    """
    if header is None:
        return []
    fields = next(_pycsv.reader([header], delimiter=sep, quotechar=quote, doublequote=True))
    if not fields:
        fields = [""]
    lowered = [f.lower() for f in fields]
    kept = {f for f in lowered if f and lowered.count(f) == 1}
    names = []
    for i, f in enumerate(fields):
        if f.lower() not in kept:
            f = f"{f}{i}" if f else f"_c{i}"
            while f.lower() in kept:
                f += "_"
            kept.add(f.lower())
        names.append(f)
    return names


def all_field_options(field_options: dict | None) -> dict:
    """``field_options`` with the defaults; a quote within quotes is doubled unless ``escape`` says otherwise."""
    given = field_options or {}
    return {**DEFAULT_FIELD_OPTIONS, "escape": given.get("quote", DEFAULT_FIELD_OPTIONS["quote"]), **given}


def _names_of(header: str | None, field_options: dict | None) -> list[str]:
    opts = all_field_options(field_options)
    return header_names(header, sep=opts["sep"], quote=opts["quote"])


def find_csv_files(
    spark: SparkSession,
    folder: str,
    pattern: str = DEFAULT_PATTERN,
    name_root: str | None = None,
    with_headers: bool = True,
) -> list[CsvFile]:
    """The files a load of ``folder`` reads, sorted by name.

    Files directly in ``folder`` whose base names match ``pattern`` (case
    sensitive) and do not begin with ``_`` or ``.``. Raises
    ``FileNotFoundError`` when there are none. File names are reported
    relative to ``name_root`` when given, else as base names.
    """
    entries = list_exports(spark, folder, pattern)
    if not entries:
        raise FileNotFoundError(f"no file matching {pattern!r} in {folder}")
    return _describe(spark, entries, name_root, with_headers)


def list_exports(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN) -> list[fs.FileEntry]:
    """Files directly in ``folder`` matching ``pattern``, listed by Spark.

    The listing runs through Spark's binary-file source with only path, size
    and time selected, so no content is read and no per-file call crosses
    from Python; Spark applies the glob and skips ``_*`` and ``.*`` names and
    subfolders, exactly as the line reads that follow.
    """
    if not fs.exists(spark, folder):
        raise FileNotFoundError(f"folder not found: {folder}")
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(fs.glob_literal(folder))
        .select(
            "path",
            "length",
            F.expr("unix_millis(modificationTime)").alias("modified_ms"),
            F.col("_metadata.file_name").alias("encoded_name"),
        )
    )
    # Spark also lists subfolders named key=value, as partitions.
    own = fs.qualified_location(spark, folder).rstrip("/")
    out = [
        fs.FileEntry(
            location=r["path"],
            name=r["path"].rsplit("/", 1)[-1],
            encoded_name=r["encoded_name"],
            size=int(r["length"]),
            modified_ms=int(r["modified_ms"]),
        )
        for r in listing.collect()
        if r["path"].rsplit("/", 1)[0] == own
    ]
    # Zero-byte files yield no row but are still files a load picks up.
    seen = {e.encoded_name for e in out}
    base = folder.rstrip("/")
    for uri in listing.inputFiles():
        encoded = uri.rsplit("/", 1)[-1]
        if encoded not in seen and fs.plain_location(uri.rsplit("/", 1)[0]) == fs.one_slash(own):
            seen.add(encoded)
            out.append(fs.file_entry(spark, f"{base}/{unquote(encoded)}"))
    out.sort(key=lambda e: e.name)
    return out


def csv_file(spark: SparkSession, path: str, name_root: str | None = None) -> list[CsvFile]:
    """One named file, described like the files of a folder load."""
    return _describe(spark, [fs.file_entry(spark, path)], name_root, True)


def _describe(spark, entries, name_root, with_headers) -> list[CsvFile]:
    headers = (
        fs.read_first_lines(spark, [e.location for e in entries])
        if with_headers
        else [None] * len(entries)
    )
    out = [
        CsvFile(entry=e, display_name=fs.relative_name(spark, e, name_root), header=h)
        for e, h in zip(entries, headers)
    ]
    out.sort(key=lambda f: f.display_name)
    return out


def check_same_header(files: list[CsvFile]) -> None:
    """Fail unless every file's header equals the first file's, as exact text.

    An empty file has no header and no rows; it does not take part.
    """
    with_header = [f for f in files if f.header is not None]
    if not with_header:
        return
    first = with_header[0]
    for f in with_header[1:]:
        if f.header != first.header:
            raise ValueError(
                f"CSV header of {f.display_name!r} differs from that of "
                f"{first.display_name!r}: {f.header!r} != {first.header!r}"
            )


def check_layout(
    files: list[CsvFile], names: list[str], field_options: dict | None = None, by_name: bool = False
) -> None:
    """Fail unless every file's header holds the declared ``names`` in their order.

    Upper and lower case count as equal. With ``by_name`` the order is free
    and names may be missing, but a file may bring no undeclared column.
    """
    wanted = [n.lower() for n in names]
    for header, members in _group_by_header(files):
        if header is None:
            continue
        found = [n.lower() for n in _names_of(header, field_options)]
        fits = set(found) <= set(wanted) if by_name else found == wanted
        if not fits:
            raise ValueError(
                f"header of {members[0].display_name!r} does not fit the declared columns: {header!r}, expected {names}"
            )


# ---------------------------------------------------------------------------
# Lines and fields


def read_lines(spark: SparkSession, files: list[CsvFile]) -> DataFrame:
    """All lines of ``files``: ``line`` (text) and the file's encoded base name."""
    df = spark.read.option("lineSep", "\n").text([fs.glob_literal(f.entry.location) for f in files])
    return lines_of(df)


def lines_of(text_df: DataFrame, keep: tuple = ()) -> DataFrame:
    """Turn a text-source frame (batch or streaming) into ``line`` + file name."""
    v = F.col("value")
    line = F.when(v.endswith("\r"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(v)
    return text_df.select(
        line.alias("line"), F.col("_metadata.file_name").alias(FILE_COLUMN), *keep
    )


def is_blank(line: Column) -> Column:
    """A line holding nothing but white space or control characters."""
    return line.rlike(r"^[\x00-\x20]*$")


def is_data(header: str | None) -> Column:
    """Whether a line is data: not blank and not equal to the header."""
    cond = ~is_blank(F.col("line"))
    return cond if header is None else cond & (F.col("line") != F.lit(header))


def data_lines(lines: DataFrame, header: str | None) -> DataFrame:
    """Lines that are data: not blank and not equal to the header."""
    return lines.where(is_data(header))


def named_lines(spark: SparkSession, files: list[CsvFile]) -> DataFrame:
    """Each line of ``files``, which lie in one folder: ``file_name``, ``line`` and whether it ``is_data``."""
    lines = None
    for header in dict.fromkeys(f.header for f in files):
        part = read_lines(spark, [f for f in files if f.header == header]).withColumn("is_data", is_data(header))
        lines = part if lines is None else lines.unionByName(part)
    folder = files[0].display_name.removesuffix(files[0].entry.name)
    name = F.concat(F.lit(folder), F.url_decode(F.replace(F.col(FILE_COLUMN), F.lit("+"), F.lit("%2B"))))
    return lines.select(name.alias("file_name"), "line", "is_data")


def split_fields(
    lines: DataFrame, width: int, field_options: dict | None = None, keep: tuple = (FILE_COLUMN,)
) -> DataFrame:
    """Parse each line into ``width`` text fields named ``_0``, ``_1``, ..."""
    opts = all_field_options(field_options)
    ddl = ", ".join(f"`_{i}` STRING" for i in range(max(width, 1)))
    parsed = F.from_csv(F.col("line"), ddl, opts).alias("_fields")
    kept = [_q(k) for k in keep]
    return lines.select(*keep, parsed).selectExpr(
        *kept, *[f"_fields._{i} AS _{i}" for i in range(width)]
    )


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _typed_exprs(names: list[str], types: list[str], inferred: bool = False) -> list[str]:
    """SQL casting text fields ``_0``, ``_1``, ... to ``types``, named ``names``.

    ``inferred`` types were learned from these very values, so every value
    fits and the casts need no checks.
    """
    return [
        f"{csv_types.cast_sql(f'_{i}', t, checked=not inferred)} AS {_q(n)}"
        for i, (n, t) in enumerate(zip(names, types))
    ]


# ---------------------------------------------------------------------------
# Typed reads


@dataclasses.dataclass
class CsvRead:
    """A typed read of CSV files, with what the load learned along the way."""

    data: DataFrame  # typed rows; columns in output order, no file column
    with_file: DataFrame  # the same rows plus FILE_COLUMN (encoded base name)
    columns: list[str]
    types: list[str]
    files: list[CsvFile]
    rows_per_file: dict[str, int] | None = None  # by display name
    file_schemas: dict[str, list[tuple[str, str]]] | None = None  # by display name


def _group_by_header(files: list[CsvFile]) -> list[tuple[str | None, list[CsvFile]]]:
    groups: dict[str | None, list[CsvFile]] = {}
    for f in files:
        groups.setdefault(f.header, []).append(f)
    return list(groups.items())


def _cells(fields: DataFrame, width: int, keep: tuple) -> DataFrame:
    """Fields unpivoted to (``_pos``, ``_v``) inside the scan's stage, so one
    classification expression serves every column."""
    array = "array(" + ", ".join(f"`_{i}`" for i in range(width)) + ")"
    return fields.selectExpr(*[f"`{k}`" for k in keep], f"posexplode({array}) AS (_pos, _v)")


def _class_masks(fields: DataFrame, width: int) -> list[int]:
    """The class mask of every field position over all rows."""
    masks = [0] * width
    if width:
        agg = _cells(fields, width, ()).groupBy("_pos").agg(csv_types.class_mask("_v").alias("_mask"))
        for row in agg.collect():
            masks[row["_pos"]] = int(row["_mask"] or 0)
    return masks


def _evidence(groups: list[DataFrame], width: int, per_file: bool) -> tuple[dict, dict]:
    """Row counts per file, and class masks per file or per header group.

    Returns ``(rows, masks)``: ``rows`` maps a file's encoded name to its data
    rows; ``masks`` maps a file name (``per_file``) or a group index to the
    class mask of every canonical position. Partial aggregation leaves a
    handful of rows per task before the exchange. Without ``per_file`` the
    result has one row per file plus one per group and column, so a folder
    of many files does not send files x columns rows to the driver.
    """
    tagged = [g.withColumn("_grp", F.lit(k)) for k, g in enumerate(groups)]
    union = reduce(lambda a, b: a.unionByName(b), tagged)
    cells = _cells(union, width, (FILE_COLUMN, "_grp"))
    aggs = [csv_types.class_mask("_v").alias("_mask"), F.count(F.when(F.col("_pos") == 0, 1)).alias("_rows")]
    # One hash update per field: masks per (file, group, position) first.
    per_cell = cells.groupBy(FILE_COLUMN, "_grp", "_pos").agg(*aggs)
    if per_file:
        result = per_cell.collect()
    else:
        # Then, on that small result, counts per file and masks per group.
        result = (
            per_cell.groupingSets([[FILE_COLUMN], ["_grp", "_pos"]], FILE_COLUMN, "_grp", "_pos")
            .agg(F.bit_or("_mask").alias("_mask"), F.sum("_rows").alias("_rows"))
            .collect()
        )
    rows: dict[str, int] = {}
    masks: dict = {}
    for r in result:
        if r[FILE_COLUMN] is not None and (per_file or r["_pos"] is None):
            rows[r[FILE_COLUMN]] = rows.get(r[FILE_COLUMN], 0) + int(r["_rows"])
        if r["_pos"] is not None:
            key = r[FILE_COLUMN] if per_file else r["_grp"]
            m = masks.setdefault(key, [0] * width)
            m[r["_pos"]] |= int(r["_mask"] or 0)
    return rows, masks


def read_csv_files(
    spark: SparkSession,
    files: list[CsvFile],
    by_name: bool = False,
    field_options: dict | None = None,
    per_file_types: bool = False,
) -> CsvRead:
    """Typed read of ``files`` (described with headers), inferring every type.

    Positional (``by_name=False``): every header must equal the first file's
    as exact text; values are bound by position and typed over all files.
    By name: each file is typed on its own, columns are matched by name
    without regard to case, spelled as the first file spells them, with new
    names appended in the order later files bring them, and types widened.
    """
    if not by_name:
        check_same_header(files)

    # An empty file has no header and no lines; it only reports 0 rows.
    groups = [(h, m) for h, m in _group_by_header(files) if h is not None]
    # Canonical columns: lower-cased names in order of first appearance.
    canon: list[str] = []
    spelled: dict[str, str] = {}
    group_names = []
    for header, _members in groups:
        names = _names_of(header, field_options)
        group_names.append(names)
        for n in names:
            key = n.lower() if by_name else n
            if key not in spelled:
                spelled[key] = n
                canon.append(key)
    if not by_name:
        canon = group_names[0] if group_names else []
        spelled = {n: n for n in canon}
    width = len(canon)
    position = {k: i for i, k in enumerate(canon)}

    # Each group: its data lines, parsed, with fields moved to canonical slots.
    aligned = []
    for (header, members), names in zip(groups, group_names):
        lines = data_lines(read_lines(spark, members), header)
        parsed = split_fields(lines, len(names), field_options)
        slots = [f"CAST(NULL AS STRING) AS _{i}" for i in range(width)]
        for j, n in enumerate(names):
            k = n.lower() if by_name else n
            slots[position[k]] = f"_{j} AS _{position[k]}"
        aligned.append(parsed.selectExpr(_q(FILE_COLUMN), *slots))

    rows, masks_by = _evidence(aligned, width, per_file_types) if aligned else ({}, {})

    rows_per_file = {f.display_name: rows.get(f.entry.encoded_name, 0) for f in files}
    file_schemas: dict[str, list[tuple[str, str]]] | None = {} if per_file_types else None
    masks = [0] * width
    for k, ((header, members), names) in enumerate(zip(groups, group_names)):
        keys = [f.entry.encoded_name for f in members] if per_file_types else [k]
        for key in keys:
            m = masks_by.get(key, [0] * width)
            masks = [a | b for a, b in zip(masks, m)]
        if per_file_types:
            for f in members:
                m = masks_by.get(f.entry.encoded_name, [0] * width)
                file_schemas[f.display_name] = [
                    (n, csv_types.resolved(csv_types.type_from_mask(m[position[n.lower() if by_name else n]])))
                    for n in names
                ]

    # Combining per-file types (int with bigint is bigint, numbers with
    # double are double, anything else mixed is text) equals typing the OR
    # of their masks, which is also the type over all values together.
    types = [csv_types.resolved(csv_types.type_from_mask(m)) for m in masks]
    columns = [spelled[k] for k in canon]

    typed_groups = [
        a.selectExpr(_q(FILE_COLUMN), *_typed_exprs(columns, types, inferred=True))
        for a in aligned
    ]
    if typed_groups:
        with_file = reduce(lambda a, b: a.unionByName(b), typed_groups)
    else:
        with_file = spark.createDataFrame([], _struct([FILE_COLUMN] + columns, ["string"] + types))
    return CsvRead(
        data=with_file.drop(FILE_COLUMN),
        with_file=with_file,
        columns=columns,
        types=types,
        files=files,
        rows_per_file=rows_per_file,
        file_schemas=file_schemas,
    )


_SPARK_TYPES = {
    csv_types.INT: T.IntegerType(),
    csv_types.BIGINT: T.LongType(),
    csv_types.DOUBLE: T.DoubleType(),
    csv_types.TIMESTAMP: T.TimestampType(),
    csv_types.STRING: T.StringType(),
}


def _struct(names: list[str], types: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in zip(names, types)])


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    by_name: bool = False,
    pattern: str = DEFAULT_PATTERN,
    name_root: str | None = None,
    field_options: dict | None = None,
    per_file_types: bool = False,
) -> CsvRead:
    """Typed read of every CSV export in ``folder`` (see :func:`read_csv_files`)."""
    files = find_csv_files(spark, folder, pattern=pattern, name_root=name_root)
    return read_csv_files(
        spark, files, by_name=by_name, field_options=field_options, per_file_types=per_file_types
    )


def read_csv(
    spark: SparkSession, path: str, name_root: str | None = None, field_options: dict | None = None
) -> CsvRead:
    """Typed read of one CSV file: names from its header, types from its values."""
    return read_csv_files(spark, csv_file(spark, path, name_root), field_options=field_options)


def read_csv_with_schema(
    spark: SparkSession,
    folder_or_files,
    schema: T.StructType | str,
    pattern: str = DEFAULT_PATTERN,
    name_root: str | None = None,
    field_options: dict | None = None,
    by_name: bool = False,
) -> CsvRead:
    """Read CSV files with declared column types; nothing is inferred.

    Names come from ``schema`` by position, or with ``by_name`` from each
    file's header; a column that a file lacks is then NULL. Line 1 and every line equal to a
    file's own header are skipped. A field that does not read as its declared
    type is NULL while the row's other fields keep their values.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    files = (
        folder_or_files
        if isinstance(folder_or_files, list)
        else find_csv_files(spark, folder_or_files, pattern=pattern, name_root=name_root)
    )
    names = [f.name for f in schema.fields]
    types = [f.dataType.simpleString() for f in schema.fields]
    parts = []
    for header, members in _group_by_header(files):
        lines = data_lines(read_lines(spark, members), header)
        if by_name:
            found = [n.lower() for n in _names_of(header, field_options)]
            slots = [
                f"_{found.index(n.lower())} AS _{i}" if n.lower() in found else f"CAST(NULL AS STRING) AS _{i}"
                for i, n in enumerate(names)
            ]
            parsed = split_fields(lines, len(found), field_options).selectExpr(_q(FILE_COLUMN), *slots)
        else:
            parsed = split_fields(lines, len(names), field_options)
        parts.append(parsed.selectExpr(_q(FILE_COLUMN), *_typed_exprs(names, types)))
    with_file = reduce(lambda a, b: a.unionByName(b), parts)
    return CsvRead(
        data=with_file.drop(FILE_COLUMN),
        with_file=with_file,
        columns=names,
        types=types,
        files=files,
    )


def typed_lines(
    lines: DataFrame,
    header: str | None,
    names: list[str],
    types: list[str],
    field_options: dict | None = None,
    keep: tuple = (),
) -> DataFrame:
    """Typed rows from a frame of lines (batch or streaming) with one known header."""
    cols = (FILE_COLUMN, *keep)
    parsed = split_fields(data_lines(lines, header), len(names), field_options, keep=cols)
    return parsed.selectExpr(*[_q(c) for c in cols], *_typed_exprs(names, types))


def read_csv_multiline(
    spark: SparkSession,
    path: str,
    pattern: str = DEFAULT_PATTERN,
    field_options: dict | None = None,
    name_root: str | None = None,
) -> CsvRead:
    """Read CSV whose quoted values may hold line breaks; types are inferred.

    ``path`` is one file or a folder of exports sharing one header. A line
    break inside quotes belongs to the value and ``""`` inside quotes is one
    quote. Records are rebuilt across splits (see
    :mod:`lakelayers.sources.csv_records`), so a large file is still read by
    many tasks. Blank records and records equal to the header are not data.
    Types follow the same rules as every other read.
    """
    try:
        files = csv_file(spark, path, name_root)
    except FileNotFoundError:
        files = find_csv_files(spark, path, pattern=pattern, name_root=name_root)
    check_same_header(files)
    header = next((f.header for f in files if f.header is not None), None)
    names = _names_of(header, field_options)
    sep = all_field_options(field_options)["sep"]
    recs = csv_records.records(spark, [f.entry.location for f in files], sep)
    parsed = split_fields(data_lines(recs, header), len(names), field_options)
    masks = _class_masks(parsed, len(names))
    types = [csv_types.resolved(csv_types.type_from_mask(m)) for m in masks]
    with_file = parsed.selectExpr(_q(FILE_COLUMN), *_typed_exprs(names, types, inferred=True))
    return CsvRead(
        data=with_file.drop(FILE_COLUMN), with_file=with_file, columns=names, types=types, files=files
    )
