"""Reading and writing the offers table: Parquet store, CSV and JSON Lines exports.

Readers never infer types: text formats are read as strings and typed with
``try_*`` casts, so one bad value becomes NULL without dropping its row.
Timestamps are written as ISO text with microseconds in UTC.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.functions.common import computed_once
from lodgeflow.sources.tables import OFFERS

ISO_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
ISO_DATE = "yyyy-MM-dd"

# The fixed column layout of CSV exports, in file order.
CSV_COLUMNS = ("hotel_name", "source", "city", "country", "checkin_date", "checkout_date", "nightly_rate",
               "currency", "available_rooms", "occupancy_pct", "room_type", "guest_score", "review_count",
               "scraped_at", "url")

PROMOTED_FIELDS = ("address", "search_city", "record_type", "location_verified")


def _typed(col: str, dtype: T.DataType) -> Column:
    """Type a text column; unreadable values become NULL."""
    c = F.col(col)
    if isinstance(dtype, T.DateType):
        return F.try_to_date(c, ISO_DATE)
    if isinstance(dtype, T.TimestampType):
        return F.coalesce(F.try_to_timestamp(c, F.lit(ISO_TS)), F.try_to_timestamp(c))
    if isinstance(dtype, T.StringType):
        return c
    return c.try_cast(dtype)


def write_csv(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write the fixed CSV layout with a header, ISO dates and NULL as an empty field."""
    out = df.select(*[F.col(c) for c in CSV_COLUMNS])
    (out.write.mode(mode)
     .option("header", True).option("escape", '"').option("quoteAll", False)
     .option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", ISO_DATE).option("timestampFormat", ISO_TS)
     .csv(path))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV exports back, typed; empty fields come back as NULL."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in CSV_COLUMNS])
    raw = (spark.read.schema(schema)
           .option("header", True).option("escape", '"').option("multiLine", True)
           .option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    raw = raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in CSV_COLUMNS])
    return raw.select(*[_typed(c, OFFERS[c].dataType).alias(c) for c in CSV_COLUMNS])


def write_json(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write JSON Lines with every column, NULLs kept as null, ISO dates and timestamps."""
    (df.write.mode(mode)
     .option("ignoreNullFields", False)
     .option("dateFormat", ISO_DATE).option("timestampFormat", ISO_TS)
     .json(path))


def read_json(spark: SparkSession, path: str, schema: T.StructType = OFFERS) -> DataFrame:
    """Read JSON Lines with a declared schema.

    Fields are read as text first and then typed, so a mistyped value only
    nulls itself; a line that is not JSON gives no row.
    """
    raw = spark.read.schema(_text_schema(schema)).option("mode", "DROPMALFORMED").json(path)
    return raw.select(*[_typed(f.name, f.dataType).alias(f.name) for f in schema.fields])


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def read_json_arrays(spark: SparkSession, path: str, schema: T.StructType = OFFERS) -> tuple[DataFrame, DataFrame]:
    """Read files that each hold one JSON array of objects; return their typed rows and the names (``file``) of unreadable files.

    A file that is cut off, empty, or anything but one valid array gives no
    rows at all.  A mistyped value only nulls itself, and an element that is
    no object gives no row.  One task reads a file as a whole.
    """
    texts = spark.read.text(path, wholetext=True)
    files = texts.select("value", F.col("_metadata.file_name").alias("file"))
    # Put in brackets, the text must be exactly one valid value, and that value an array
    readable = F.ltrim("value", F.lit(" \t\r\n")).startswith("[") & F.coalesce(F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1, F.lit(False))
    # An array of objects is parsed in one go; that gives NULL if any element is something else, and each is then looked at by itself
    objects = F.filter(F.from_json("value", "array<string>"), lambda element: F.ltrim(element).startswith("{"))
    rows = F.coalesce(F.from_json("value", T.ArrayType(_text_schema(schema))), F.transform(objects, lambda element: F.from_json(element, _text_schema(schema))))
    raw = files.filter(readable).select(F.explode(rows).alias("row")).filter(F.col("row").isNotNull()).select("row.*")
    # Empty files give no text to judge, but are listed like all others
    listed = spark.createDataFrame([(unquote(name.rsplit("/", 1)[-1]),) for name in texts.inputFiles()], "file string")
    unreadable = listed.join(files.filter(readable), "file", "left_anti")
    return raw.select(*[_typed(f.name, f.dataType).alias(f.name) for f in schema.fields]), unreadable


def json_members(raw: Column) -> Column:
    """Members of a JSON object in a text column, as a map of variants; the last value of a repeated key counts.

    Text that is NULL or not a JSON object has no members.
    """
    empty = F.create_map().cast("map<string,variant>")
    pairs = F.map_entries(F.coalesce(F.from_json(raw, "map<string,variant>"), empty))

    def last_of_each(pairs: Column) -> Column:
        return computed_once(F.transform(pairs, lambda e: e["key"]), lambda keys: F.filter(
            pairs, lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"])))

    return F.map_from_entries(computed_once(pairs, last_of_each))


def promoted_field(name: str, dtype: str = "string") -> Column:
    """Column ``name``, or where it is NULL the member of that name in raw_data if it has the JSON type of ``dtype``."""
    value = F.try_element_at(json_members(F.col("raw_data")), F.lit(name))
    member = F.when(F.schema_of_variant(value) == dtype.upper(), F.try_variant_get(value, "$", dtype))
    return F.coalesce(F.col(name), member)


def promote_fields(offers: DataFrame) -> DataFrame:
    """Fill address, search_city, record_type and location_verified from raw_data when NULL.

    Texts only take JSON strings, location_verified only a JSON boolean.
    """
    return offers.withColumns({name: promoted_field(name, "boolean" if name == "location_verified" else "string")
                               for name in PROMOTED_FIELDS})


def append_offers(df: DataFrame, target: str) -> int:
    """Append rows to the offers store, partitioned by check-in month; returns the saved count.

    The count comes from an ``Observation`` on the write itself, so the rows
    are not computed twice.
    """
    obs = Observation("saved")
    out = df.withColumn("checkin_month", F.date_format("checkin_date", "yyyy-MM")).observe(
        obs, F.count(F.lit(1)).alias("rows"))
    out.write.mode("append").partitionBy("checkin_month").parquet(target)
    return int(obs.get["rows"])


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write a result table as Parquet and return its row count (observed during the write)."""
    obs = Observation("written")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get["rows"])
