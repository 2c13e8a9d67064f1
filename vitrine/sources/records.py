"""Reading catalogue records from JSON Lines: files on disk, or the lines of a delivery.

A delivery line is *blank* (empty or white space after one leading byte order mark),
a *record* (its trimmed text is exactly one JSON object) or *malformed* (anything
else: cut-off objects, ``null``, arrays, error pages). Malformed lines are set
aside instead of failing the load, and blank ones are skipped. Every check runs in
the JVM with Spark's JSON parser; no line goes through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from vitrine.models.indexed import FILE_COL, ROW_COL
from vitrine.schemas import RECORD_SCHEMA

BOM = "\ufeff"  # byte order mark that may open a file's first line
_END = "_end_of_line"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
           "allowUnquotedFieldNames": "false", "allowNumericLeadingZeros": "false",
           "allowBackslashEscapingAnyCharacter": "false"}


def _loose(dt):
    """The record schema as parsed from text: numbers that may arrive as strings are
    read as text and cast afterwards, so one mistyped field never voids a record."""
    if isinstance(dt, StructType):
        return StructType([StructField(f.name, _loose(f.dataType)) for f in dt.fields])
    if isinstance(dt, ArrayType):
        return ArrayType(_loose(dt.elementType))
    if isinstance(dt, (IntegerType, LongType)):
        return StringType()
    return dt


# Field names are matched exactly by the JSON parser, so the lower-case spelling of
# unitCode is its own field; the parsed struct is then cast (by position) to names
# that differ in more than case, so both can be referenced.
PARSE_SCHEMA = StructType([*_loose(RECORD_SCHEMA).fields, StructField("unitcode", StringType())])
PARSED_SCHEMA = StructType([*_loose(RECORD_SCHEMA).fields,
                            StructField("unit_code_lower", StringType())])


def without_bom(line: Column) -> Column:
    return F.regexp_replace(line, f"^{BOM}", "")


def stripped(line: Column) -> Column:
    """The line without one leading byte order mark and surrounding white space."""
    return F.regexp_replace(without_bom(line), r"^\s+|\s+$", "")


def is_blank(line: Column) -> Column:
    return stripped(line) == F.lit("")


def whole_number(text: Column) -> Column:
    """A number's text as bigint, also when written like ``1.7e9`` or ``1700000000.0``."""
    return F.coalesce(text.try_cast("bigint"), text.try_cast("decimal(38,6)").try_cast("bigint"))


def _end_mark(text: Column) -> Column:
    """The text's own hash, so no text can hold it."""
    return F.xxhash64(text).cast("string")


def marked_array(text: Column, schema: StructType) -> Column:
    """Stripped text parsed as the first element of an array whose second is an end mark."""
    marked = StructType([*schema.fields, StructField(_END, StringType())])
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"'), _end_mark(text), F.lit('"}]')),
                       ArrayType(marked), _STRICT)


def whole_object(array: Column, text: Column, schema: StructType) -> Column:
    """The object in a ``marked_array``, null when the text is not exactly one JSON object.

    Only one whole object leaves exactly two elements: a stray bracket or brace ends the
    array early or breaks it, and a second object moves the mark.
    """
    whole = (F.size(array) == 2) & (F.get(array, 1)[_END] == _end_mark(text))
    first = F.get(array, 0)
    return F.when(whole & first.isNotNull(), first.dropFields(_END) if schema.fields else first)


def is_json_object(line: Column) -> Column:
    """True when the trimmed line is, as a whole, exactly one strict JSON object."""
    text, nothing = stripped(line), StructType([])
    return whole_object(marked_array(text, nothing), text, nothing).isNotNull()


def classify_lines(lines: DataFrame, line_col: str = "line",
                   schema: StructType | None = None) -> DataFrame:
    """Add ``kind`` (``blank``, ``record`` or ``malformed``); with ``schema`` also
    ``_parsed``, the record parsed with it.

    Every line is parsed once: Spark does not copy an expression out of a generator, as it
    would into each later use of a projected column.
    """
    wanted = schema if schema is not None else StructType([])
    text = lines.withColumn("_text", stripped(F.col(line_col)))
    text = text.select("*", F.explode(F.array(marked_array(F.col("_text"), wanted))).alias("_array"))
    text = text.withColumn("_parsed", whole_object(F.col("_array"), F.col("_text"), wanted))
    kind = (F.when(F.col("_text").isNull() | (F.col("_text") == ""), F.lit("blank"))
            .when(F.col("_parsed").isNotNull(), F.lit("record"))
            .otherwise(F.lit("malformed")))
    out = text.withColumn("kind", kind).drop("_text", "_array")
    return out if schema is not None else out.drop("_parsed")


def record_file_lines(lines: DataFrame, suffix: str = ".txt") -> DataFrame:
    """Lines of record files only: those whose key ends with ``suffix`` (exactly)."""
    return lines.filter(F.col("file_key").endswith(suffix))


def malformed_lines(lines: DataFrame, suffix: str = ".txt") -> DataFrame:
    """Lines of record files that are neither blank nor a JSON object, as stored."""
    classified = classify_lines(record_file_lines(lines, suffix))
    return classified.filter(F.col("kind") == "malformed").select("file_key", "line_no", "line")


def delivery_file_receipts(lines: DataFrame, suffix: str = ".txt") -> DataFrame:
    """Per record file: lines, records, malformed lines and blank lines."""
    classified = classify_lines(record_file_lines(lines, suffix))
    return classified.groupBy("file_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "record").alias("records"),
        F.count_if(F.col("kind") == "malformed").alias("malformed"),
        F.count_if(F.col("kind") == "blank").alias("blank"),
    )


def conform_parsed(parsed: Column) -> list[Column]:
    """Parsed text fields back to the record types."""
    p = parsed

    def res(r: Column) -> Column:
        return F.struct(r["label"].alias("label"),
                        r["width"].try_cast("int").alias("width"),
                        r["height"].try_cast("int").alias("height"),
                        r["url"].alias("url"), r["dimensions"].alias("dimensions"))

    def medium(m: Column) -> Column:
        return F.struct(m["type"].alias("type"), m["guid"].alias("guid"),
                        m["idsId"].alias("idsId"), m["thumbnail"].alias("thumbnail"),
                        m["content"].alias("content"),
                        F.transform(m["resources"], res).alias("resources"))

    content = p["content"]
    media = content["descriptiveNonRepeating"]["online_media"]["media"]
    conformed_content = F.when(content.isNotNull(), F.struct(
        content["freetext"].alias("freetext"),
        content["indexedStructured"].alias("indexedStructured"),
        F.when(content["descriptiveNonRepeating"].isNotNull(), F.struct(
            F.when(content["descriptiveNonRepeating"]["online_media"].isNotNull(), F.struct(
                F.transform(media, medium).alias("media"))).alias("online_media")
        )).alias("descriptiveNonRepeating"),
    ))
    return [
        p["id"].alias("id"),
        F.coalesce(p["unitCode"], p["unit_code_lower"]).alias("unitCode"),
        p["type"].alias("type"), p["url"].alias("url"), p["title"].alias("title"),
        p["hash"].alias("hash"), p["docSignature"].alias("docSignature"),
        whole_number(p["timestamp"]).alias("timestamp"),
        whole_number(p["lastTimeUpdated"]).alias("lastTimeUpdated"),
        conformed_content.cast(RECORD_SCHEMA["content"].dataType).alias("content"),
    ]


def read_delivery_records(lines: DataFrame, suffix: str = ".txt") -> DataFrame:
    """The records of a delivery's record files, in (file key, line number) order.

    Only JSON-object lines become records; ``unitcode`` is accepted for ``unitCode``,
    unknown fields are ignored and numbers sent as text are cast. Each record
    carries ``_file`` and ``_row`` (the file key and line number) as its order.
    """
    classified = classify_lines(record_file_lines(lines, suffix), schema=PARSE_SCHEMA)
    recs = classified.filter(F.col("kind") == "record")
    parsed = F.col("_parsed").cast(PARSED_SCHEMA)
    return recs.select(*conform_parsed(parsed),
                       F.col("file_key").alias(FILE_COL), F.col("line_no").alias(ROW_COL))


SPLIT_COL = "_split"
FILE_ORDER = (FILE_COL, SPLIT_COL, ROW_COL)


def read_record_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Read JSON Lines record files with the declared schema; a malformed line fails
    the read. Each file is read on its own (no concatenation, so a missing final
    newline cannot fuse two records).

    JSON has no row-index column, so the storage order is (file, split start, row id
    taken directly on the scan): splits of a file are ordered by their byte offset,
    and a split is read in line order by one task. Index such records with
    ``index_records(df, FILE_ORDER, block=[F.col(FILE_COL), F.col(SPLIT_COL)])``.
    """
    df = (spark.read.schema(RECORD_SCHEMA).option("mode", "FAILFAST")
          .option("multiLine", "false").json(paths))
    return df.select("*", F.col("_metadata.file_path").alias(FILE_COL),
                     F.col("_metadata.file_block_start").alias(SPLIT_COL),
                     F.monotonically_increasing_id().alias(ROW_COL))

