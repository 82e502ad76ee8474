"""Raw tables from CSV files that arrive whole, each as one row of a table."""

from __future__ import annotations

import csv
import io
import os
import re
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from ..session import materialize
from .schemas import RAW_SOURCES

#: Field texts that stand for a missing value, quoted or not.
MISSING = {
    "", "NA", "N/A", "n/a", "<NA>", "#N/A", "#N/A N/A", "#NA", "NaN", "nan", "-NaN", "-nan",
    "NULL", "null", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
}
#: Records that leave a task together.
BATCH = 2_000
#: Characters of a file that one task parses.
BLOCK = 1 << 20
#: A quoted field from the start of a field on; without its closing quote it runs to the end.
QUOTED = re.compile(r'(?:^|[,\r\n])"(?:[^"]++|"")*+("?)')
#: The rest of a record whose text starts with a quoted field, with the line break that ends it.
RECORD = re.compile(r'"(?:[^"]++|"")*+"(?:[^,\r\n]++|,"(?:[^"]++|"")*+"|,(?!"))*+(?:\r\n?|\n)')
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
TABLES = {table: schema for table, schema in RAW_SOURCES.values()}


def _lines(text: str) -> Iterator[list[str]]:
    """Header and records of a file, without empty lines."""
    csv.field_size_limit(sys.maxsize)
    return (fields for fields in csv.reader(io.StringIO(text, newline="")) if fields)


def text_blocks(files: DataFrame, size: int) -> DataFrame:
    """``(file, table_name, block, text)``: every file in blocks of ``size`` characters or a
    little more, cut after line breaks, quoted or not."""

    schema = pa.schema([("file", pa.int64()), ("table_name", pa.string()), ("block", pa.int32()), ("text", pa.string())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, table, content in zip(*(column.to_pylist() for column in batch.columns)):
                text, start, block = (content or "").lstrip("\r\n"), 0, 0
                while start < len(text):
                    end = text.find("\n", start + size) + 1 or len(text)
                    row = {"file": file, "table_name": table, "block": block, "text": text[start:end]}
                    yield pa.RecordBatch.from_pylist([row], schema=schema)
                    start, block = end, block + 1

    numbered = files.select(F.monotonically_increasing_id().alias("file"), "table_name", "content")
    return numbered.mapInArrow(cut, "file long, table_name string, block int, text string")


def with_quotes(blocks: DataFrame) -> DataFrame:
    """``blocks`` with what depends on the text before them: whether a quoted field is open at
    their end if none was at their start (``after_closed``) or if one was (``after_open``), and
    for the latter the characters up to the end of the open record (``head``, null if it does
    not end here)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        is_open = lambda text: any(not field[1] for field in QUOTED.finditer(text))
        for rows in batches:
            texts = rows["text"]
            ends = [RECORD.match(f'"{text}') for text in texts]
            yield rows.assign(
                after_closed=[is_open(text) for text in texts],
                after_open=[is_open(f'"{text}') for text in texts],
                head=pd.array([end and end.end() - 1 for end in ends], "Int32"),
            )

    schema = "file long, table_name string, block int, text string, after_closed boolean, after_open boolean, head int"
    return blocks.mapInPandas(read, schema)


def whole_records(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(file, table_name, part, text)``, the texts of all files cut only where records end,
    and ``(file)`` for those that end inside a quoted field.

    Whether a quote is open is carried from block to block over one small row for each; a
    record that goes on in later blocks is put together in the part where it starts."""

    def carried(rows: pd.DataFrame) -> pd.DataFrame:
        rows, is_open, part, out = rows.sort_values("block"), False, 0, []
        for row in rows.itertuples():
            whole = is_open and pd.isna(row.head)
            out.append((row.file, row.block, is_open, part))
            part = part if whole else row.block
            is_open = row.after_open if is_open else row.after_closed
        return pd.DataFrame([(*row, is_open) for row in out], columns=["file", "block", "is_open", "part", "unclosed"])

    marked = materialize(with_quotes(blocks.repartition("file", "block")), "csv-blocks")
    state = marked.select("file", "block", "after_closed", "after_open", "head").groupBy("file").applyInPandas(
        carried, "file long, block int, is_open boolean, part int, unclosed boolean"
    )
    state = materialize(state, "csv-quotes")
    head = F.coalesce("head", F.length("text"))
    piece = lambda part, text: F.struct(part.alias("part"), F.struct("block", text.alias("text")).alias("piece"))
    own = piece(F.col("block"), F.when(F.col("is_open"), F.substring("text", head + 1, F.length("text"))).otherwise(F.col("text")))
    pieces = F.when(F.col("is_open"), F.array(piece(F.col("part"), F.substring("text", F.lit(1), head)), own)).otherwise(F.array(own))
    parts = marked.join(state, ["file", "block"]).select("file", "table_name", F.inline(pieces)).where("piece.text != ''")
    text = F.array_join(F.transform(F.sort_array(F.collect_list("piece")), lambda p: p["text"]), "")
    return parts.groupBy("file", "table_name", "part").agg(text.alias("text")), state.where("unclosed").select("file").distinct()


def read_records(files: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(table_name, record)`` for every record of the sound files in
    ``files(table_name, content)``; the record maps each header name of its file to the
    field's text as written, or to null.

    A file without records, with a record of more fields than its header, or with a quote
    that never closes gives nothing at all.  Large files are cut at record ends and parsed by
    many tasks."""
    parts, unclosed = whole_records(text_blocks(files, block))
    parts = materialize(parts, "csv-parts")

    def first_line(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"file": rows["file"], "header": [next(_lines(text), []) for text in rows["text"]]})

    headers = parts.where("part = 0").select("file", "text").mapInPandas(first_line, "file long, header array<string>")
    schema = pa.schema([
        ("file", pa.int64()), ("table_name", pa.string()), ("too_long", pa.bool_()), ("record", pa.map_(pa.string(), pa.string())),
    ])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, table, part, text, header in zip(*(column.to_pylist() for column in batch.columns)):
                lines, rows = _lines(text), []
                if part == 0:
                    next(lines, None)
                for fields in lines:
                    values = [None if value in MISSING else value for value in fields]
                    rows.append((file, table, len(fields) > len(header), [*zip(header, values + [None] * (len(header) - len(values)))]))
                    if len(rows) == BATCH:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    to_parse = parts.join(headers, "file").select("file", "table_name", "part", "text", "header")
    records = materialize(to_parse.mapInArrow(parsed, "file long, table_name string, too_long boolean, record map<string,string>"), "csv-records")
    faulty = records.where("too_long").select("file").union(unclosed).distinct()
    return records.join(faulty, "file", "left_anti").select("table_name", "record")


def _typed(text: Column, kind: DataType) -> Column:
    """The text as a value of a column; null if a number column holds no number."""
    if kind == StringType():
        return text
    return F.when(text.rlike(NUMBER), F.coalesce(text.try_cast(kind), text.try_cast("double").try_cast(kind)))


def ingest_csv_files(files: DataFrame, raw_dir: str) -> DataFrame:
    """Write each raw table from its sound files to ``raw_dir/<table>``, replacing the
    previous one, with the columns and types of its schema; a column that a file lacks is
    null.  A table without sound files keeps what it had.

    Returns one row per table and column of its files: ``table_name``, ``column_name``,
    ``loaded``, ``row_count``, ``null_count`` (records without a value, or whose file lacks
    the column) and ``text_chars`` (characters of its values).  A table that is not loaded
    has one row, without a column name; so has a table that no schema describes."""
    records = read_records(files.where(F.col("table_name").isin([*TABLES])))
    totals = materialize(records.groupBy("table_name").agg(F.count("*").alias("row_count")), "csv-totals")
    # At most one row for each schema.
    for (table,) in totals.select("table_name").collect():
        columns = [_typed(F.try_element_at("record", F.lit(f.name)), f.dataType).alias(f.name) for f in TABLES[table].fields]
        rows = records.where(F.col("table_name") == table).select(*columns)
        rows.write.mode("overwrite").parquet(os.path.join(raw_dir, table))
    cells = records.select("table_name", F.explode("record").alias("column_name", "value"))
    columns = cells.groupBy("table_name", "column_name").agg(
        F.count("value").alias("values"), F.sum(F.length("value")).alias("chars")
    )
    tables = files.select("table_name").distinct().join(totals, "table_name", "left").join(columns, "table_name", "left")
    zero = F.lit(0).cast("long")
    return tables.select(
        "table_name",
        "column_name",
        F.col("row_count").isNotNull().alias("loaded"),
        F.coalesce("row_count", zero).alias("row_count"),
        F.coalesce(F.col("row_count") - F.col("values"), zero).alias("null_count"),
        F.coalesce("chars", zero).alias("text_chars"),
    )
